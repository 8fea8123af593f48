"""Detection of secrets and related credential components in text, using only Spark SQL.

Strong rules are specific enough to be reported on their own. Weak matches, such as a user name,
host or short password, are reported only when a complementary match is nearby in the same paragraph
or section. Texts are read once and never shuffled. Only offsets are stored, never secret values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tierforge.llm.corpus import select_keyed_texts, evaluate_once
from tierforge.llm.workspace import Workspace

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule that matches ``label``, ``value`` and ``lookahead`` in sequence.

    Matches are leftmost and non-overlapping; those whose value fails the ``accept`` regex are then
    dropped. Every match contains one of the ``cues`` substrings, so they serve as a prefilter: the
    regex is skipped for texts that contain none.
    """

    name: str
    role: str
    value: str
    label: str = ""
    lookahead: str = ""
    accept: str = ""
    cues: tuple[str, ...] = ("",)

    @property
    def pattern(self) -> str:
        """The full regular expression, with the value as its first capture group."""
        return f"{self.label}({self.value}){self.lookahead}"


def _make_assignment_rule(
    name: str, role: str, keywords: str, value: str, accept: str = ""
) -> CredentialRule:
    label = rf"""(?i:{keywords})["']?\x20*[:=]\x20*["']?"""
    return CredentialRule(name, role, value, label, accept=accept, cues=(":", "="))


STRONG_RULES = (
    _make_assignment_rule(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        ".{12}",
    ),
    CredentialRule("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", cues=("AKIA",)),
    CredentialRule("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_RULES = (
    _make_assignment_rule(
        "password",
        SECRET,
        "password|passwd|pwd|secret|token|(?:api|access|secret)_?key",
        r"""[^\s"',;]{4,}""",
        accept=r"^(?![<{$%*]|AKIA)",
    ),
    CredentialRule(
        "url_password",
        SECRET,
        r"[^\s/@]+",
        r"://[^\s/:@]*:",
        lookahead="(?=@)",
        cues=("://",),
    ),
    CredentialRule(
        "bare_key",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}",
        lookahead="(?![A-Za-z0-9+/=])",
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    _make_assignment_rule(
        "user",
        IDENTIFIER,
        "user(?:_?name|_?id)?|login|(?:client|account|key)_?id",
        "[A-Za-z0-9_.@-]{3,}",
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        "[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?",
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?",
        cues=("://",),
    ),
    _make_assignment_rule(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        "[A-Za-z0-9.-]++(?!://)(?::[0-9]{1,5})?",
    ),
)
CREDENTIAL_RULES = STRONG_RULES + WEAK_RULES

# A scope ends at the newline before a blank line or a section header such as [profile].
_SCOPE_END_RULE = CredentialRule(
    "scope_end", "", r"\n", lookahead=r"(?=[ \t\r]*+(?:\[[^\]\n]{1,80}\][ \t\r]*+)?\n)"
)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Scan documents for credentials and return doc_id and findings for each input row.

    Findings are sorted by start, then rank. Each has start, rank (the rule's index in
    CREDENTIAL_RULES), stop (exclusive), value_start (the start of the value to redact), kind, role,
    strong and linked. Offsets are in code points and span the whole match.

    A match is linked if a complementary match is within ``max_distance`` characters in the same
    scope: secrets pair with identifiers or endpoints, and vice versa. Strong matches are always
    reported. Weak matches are reported only if linked and not contained in a strong match with the
    same role.

    Null and empty texts have no findings, and long texts are scanned in full. Ids may be null or
    non-unique, and duplicate rows get the same findings. Empty input produces empty output; other
    columns are ignored.
    """
    if max_distance < 1:
        raise ValueError("The reach must be at least one character.")
    workspace = Workspace(docs.sparkSession)
    matches = array(
        *(_matches(col("text"), rule) for rule in (*CREDENTIAL_RULES, _SCOPE_END_RULE))
    )
    scanned = workspace.store(
        select_keyed_texts(docs).select("key", matches.alias("matches"))
    )
    candidates = workspace.store(_extract_candidates(scanned))
    finding = struct(
        "start", "rank", "stop", "value_start", "kind", "role", "strong", "linked"
    )
    findings = (
        candidates.join(
            _find_paired_candidates(candidates, max_distance),
            ["key", "rank", "start"],
            "left",
        )
        .fillna({"linked": False})
        .filter("strong OR linked")
        .groupBy("key")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned.join(findings, "key", "left").select(
        "key.doc_id", coalesce("findings", array()).alias("findings")
    )


def _matches(text: Column, rule: CredentialRule) -> Column:
    """Return each match's preceding gap, length, value length and accepted flag; null if none."""

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = regexp_extract(match, f"{rule.label}({rule.value})", 1)
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            value.rlike(rule.accept).alias("accepted"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(gaps, matches, build_match_struct))

    passes_prefilter = greatest(
        lit(False), *(text.contains(substring) for substring in rule.cues)
    )
    return when(
        passes_prefilter,
        evaluate_once(regexp_extract_all(text, lit(rule.pattern), 0), zip_with_gaps),
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Explode the matches into one row per candidate, with its offsets and scope index."""
    has_match = exists(
        F.slice("matches", 1, len(CREDENTIAL_RULES)), lambda x: x.isNotNull()
    )
    matches = (
        scanned.filter(has_match)
        .dropDuplicates(["key"])
        .select("key", posexplode("matches").alias("rank", "of_kind"))
        .select("key", "rank", posexplode("of_kind").alias("number", "match"))
        .select("key", "rank", "number", "match.*")
    )
    rule_window = Window.partitionBy("key", "rank").orderBy("number")
    doc_window = Window.partitionBy("key").orderBy("start")
    role_window = Window.partitionBy("key", "role").orderBy("value_start")
    rank, stop = col("rank"), col("stop")
    return (
        matches.withColumn("stop", F.sum(col("gap") + col("length")).over(rule_window))
        .filter("accepted")
        .withColumn("start", stop - col("length"))
        .withColumn("scope", count_if(rank == len(CREDENTIAL_RULES)).over(doc_window))
        .filter(rank < len(CREDENTIAL_RULES))
        .withColumns(
            {
                "value_start": stop - col("value_length"),
                "kind": get(lit([rule.name for rule in CREDENTIAL_RULES]), rank),
                "role": get(lit([rule.role for rule in CREDENTIAL_RULES]), rank),
                "strong": rank < len(STRONG_RULES),
            }
        )
        .withColumn(
            "covered_to",
            F.max(when(col("strong"), stop).otherwise(0)).over(role_window),
        )
        .filter("strong OR stop > covered_to")
        .select(
            "key",
            "scope",
            "rank",
            "kind",
            "role",
            "strong",
            "start",
            "value_start",
            "stop",
        )
    )


def _find_paired_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Find candidates with a nearby complementary match, using a binned range join.

    Bins are ``max_distance`` characters wide. Matches of the same rule never overlap, so each bin
    holds few candidates regardless of how many the text contains.
    """

    def explode_into_bins(margin: int) -> DataFrame:
        first = (col("start") - margin) / max_distance
        last = (col("stop") + margin) / max_distance
        return candidates.withColumn(
            "stretch", explode(sequence(floor(first), floor(last)))
        )

    same_bin = [
        col(f"part.{key}") == col(f"near.{key}") for key in ("key", "scope", "stretch")
    ]
    is_complementary = (col("part.role") == SECRET) != (col("near.role") == SECRET)
    gap = greatest("part.start", "near.start") - least("part.stop", "near.stop")
    return (
        explode_into_bins(max_distance)
        .alias("part")
        .join(
            explode_into_bins(0).alias("near"),
            [*same_bin, is_complementary, gap <= max_distance],
            "left_semi",
        )
        .select("key", "rank", "start", lit(True).alias("linked"))
        .distinct()
    )
