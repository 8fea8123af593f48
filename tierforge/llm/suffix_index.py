"""A log-structured index of sparse suffix arrays over a corpus ingested in batches.

Each batch gets its own suffix array, which is merge-scanned against the existing levels to find
suffixes that share a prefix. Before the scan, levels with the same number of batches are merged,
like carries in a binary counter. Batch n is therefore compared with at most log2(n) levels, and no
suffix has been rewritten more than log2(n) times.

All arrays are bucketed identically by prefix and sorted within each bucket. Only the new batch is
shuffled; scans and merges run bucket by bucket.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tierforge.llm.corpus import select_keyed_texts
from tierforge.llm.suffix_sampling import POSITION_COLUMNS, SamplingConfig
from tierforge.llm.workspace import Workspace

_SUFFIX_COLUMNS = ["prefix", "key", *POSITION_COLUMNS]


class IndexLevel(NamedTuple):
    """A suffix array covering a power-of-two number of batches."""

    batches: int
    suffixes: DataFrame


class SuffixIndex:
    """Incremental index that finds sampled suffixes with a common prefix."""

    def __init__(
        self, spark: SparkSession, sampling: SamplingConfig = SamplingConfig()
    ):
        self.sampling = sampling
        self.workspace = Workspace(spark)
        self.levels: list[IndexLevel] = []
        self._texts: list[DataFrame] = []
        self._matches: list[DataFrame] = []
        self._closed = False

    def add(self, docs: DataFrame, num_batches: int = 1) -> None:
        """Read the documents once and index them in ``num_batches`` batches of similar size."""
        if self._closed or num_batches < 1:
            raise ValueError(
                "Documents are added to an open index, in at least one batch."
            )
        self._texts.append(select_keyed_texts(docs))
        batch_col = pmod(F.hash("key"), lit(num_batches))
        sampled_df = self.workspace.store(
            self.sampling.suffixes(self._texts[-1]).withColumn("batch", batch_col),
            ["batch"],
        )
        self._matches.append(
            self.workspace.store(sampled_df.filter("matched").select(_SUFFIX_COLUMNS))
        )
        for batch_id in range(num_batches):
            batch_df = sampled_df.filter((col("batch") == batch_id) & col("represents"))
            self._insert(
                self.workspace.store_sorted(batch_df.select(_SUFFIX_COLUMNS), "prefix")
            )
        self.workspace.release(sampled_df)

    def close(self) -> None:
        """Release the levels and reject further documents. Texts and matches remain available."""
        self.workspace.release(*(level.suffixes for level in self.levels))
        self.levels, self._closed = [], True

    def texts(self) -> DataFrame:
        """Return the key and text of every document indexed so far."""
        return reduce(DataFrame.union, self._texts)

    def matches(self) -> DataFrame:
        """Return all sampled suffixes with a repeated prefix. The result may contain duplicates."""
        return reduce(DataFrame.union, self._matches)

    def _insert(self, batch_df: DataFrame) -> None:
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            (num_batches, newer_df), (_, older_df) = (
                self.levels.pop(),
                self.levels.pop(),
            )
            merged_df = self.workspace.store_sorted(
                _union_suffixes(older_df, newer_df), "prefix"
            )
            self.levels.append(IndexLevel(2 * num_batches, merged_df))
            self.workspace.release(older_df, newer_df)
        self._matches.append(self.workspace.store(self._merge_scan(batch_df)))
        self.levels.append(IndexLevel(1, batch_df))

    def _merge_scan(self, batch_df: DataFrame) -> DataFrame:
        """Return both sides of each prefix match within the new batch or between it and a level."""
        match_dfs = [
            _match_by_prefix(
                batch_df, batch_df.groupBy("prefix").count().filter("count > 1")
            )
        ]
        for level in self.levels:
            match_dfs += [
                _match_by_prefix(batch_df, level.suffixes),
                _match_by_prefix(level.suffixes, batch_df),
            ]
        return reduce(DataFrame.union, match_dfs)


def _union_suffixes(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    # Spark preserves bucketing only for row-based unions. Unfiltered scans would be columnar.
    return older_df.union(newer_df).filter(col("prefix").isNotNull())


def _match_by_prefix(suffixes_df: DataFrame, other_df: DataFrame) -> DataFrame:
    return suffixes_df.join(other_df.hint("merge"), "prefix", "left_semi")
