import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import xxhash64

from tests.llm.corpora import make_edge_case_rows, table
from tests.support import assert_matches_sql, to_multiset
from tierforge.llm import block_naming
from tierforge.llm.block_naming import find_exact_duplicates
from tierforge.llm.queries import exact_copy_groups


def find_duplicates_reference(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max(
            (candidate for candidate in ids if candidate is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            digest = sha256(text.encode()).hexdigest()
            yield doc_id, canonical_id, len(ids), index == ids.index(
                canonical_id
            ), digest


def make_similar_texts():
    """Generate texts that are prefixes of each other or differ by a byte; a third are identical."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé", weights=[9, 1], k=rng.randrange(20)))
        for _ in range(400)
    ]
    return list(enumerate([*texts, *["aaaaéaaaaaaaaa"] * 200, "A", "a ", "a\x00"]))


def test_groups_only_identical_texts(spark):
    rows = make_similar_texts()
    assert to_multiset(
        find_exact_duplicates(table(spark, rows), block_bytes=3)
    ) == to_multiset(find_duplicates_reference(rows))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def colliding_hash(*columns, original_hash=xxhash64):
        is_value_column = isinstance(columns[0], str) and columns[0] == "value"
        return (
            original_hash(*columns) % 2 if is_value_column else original_hash(*columns)
        )

    monkeypatch.setattr(block_naming.F, "xxhash64", colliding_hash)
    rows = make_similar_texts()
    assert to_multiset(
        find_exact_duplicates(table(spark, rows), block_bytes=16)
    ) == to_multiset(find_duplicates_reference(rows))


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    assert to_multiset(
        find_exact_duplicates(table(spark, rows), block_bytes=1 << 17)
    ) == to_multiset(find_duplicates_reference(rows))


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_copy_groups(spark, sample_dir), exact_copy_groups, sample_dir
    )
