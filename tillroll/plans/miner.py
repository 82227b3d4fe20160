"""The mining flow over one transactions table, stage by stage.

``BasketMiner`` wires the operators together the way a mining run uses them:
threshold, item counts, frequent items and their dictionary, pruned and
encoded transactions, weighted patterns, length histogram, feasible lengths,
the size bound and the candidates. Each stage is built once, on first use.
The transactions are read by exactly two passes: one aggregate gives the
item counts and the transaction count together, and one pass prunes and
encodes them into weighted patterns. The transactions are persisted between
the two, and the small stages that several others read (counts, threshold,
frequent items, patterns) are checkpointed to the shared folder, so a lost
executor never forces a rerun from the raw data. Only a handful of numbers
(m, the bound) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import candidates as cand
from tillroll.operators import counting, encoding, lengths, support, transactions
from tillroll.operators.dictionary import DEFAULT_VOCAB_LIMIT, ItemDictionary, build_dictionary
from tillroll.session import shared_dir


class BasketMiner:
    """Lazily computed stages of one mining run.

    ``tx`` has ``items`` plus the key columns ``keys`` that identify a
    transaction. ``max_len`` 0 means the automatic bound.

    ``long_items`` optionally gives the same transactions in long form (the
    key columns and an ``item`` column, one row per occurrence). Counting and
    patterns then read it instead of the baskets, so no transaction is ever
    gathered into one task; ``tx`` may be None when no per-transaction result
    (pruned or encoded baskets) is needed.
    """

    def __init__(self, tx: DataFrame | None, keys: Sequence[str], min_support,
                 max_len: int | None = 0, vocab_limit: int = DEFAULT_VOCAB_LIMIT,
                 max_candidates: int = cand.DEFAULT_MAX_CANDIDATES,
                 long_items: DataFrame | None = None):
        self.min_support = support.validate_support(min_support)
        if tx is None and long_items is None:
            raise ValueError("give the transactions as baskets, in long form, or both")
        # The transactions are read by two passes (counting, then pruning and
        # encoding). Baskets are built through a shuffle, so they are kept on
        # the executors rather than built twice; the long form is a plain
        # column-pruned scan, which is cheaper to read again than to cache.
        self.long_items = long_items
        if long_items is not None:
            source = long_items
            self.tx = tx
        else:
            source = tx.persist(StorageLevel.MEMORY_AND_DISK)
            self.tx = source
        self._source = source
        self.keys = list(keys)
        self.max_len = max_len
        self.vocab_limit = vocab_limit
        self.max_candidates = max_candidates
        self.spark = source.sparkSession
        shared_dir(self.spark)

    @cached_property
    def counts_and_threshold(self) -> tuple[DataFrame, DataFrame]:
        if self.long_items is not None:
            counted = support.long_counts_with_total(self._source, self.keys, "item")
        else:
            counted = support.item_counts_with_total(self._source)
        counted = counted.checkpoint(eager=True)
        counts, threshold = support.split_counts(counted, self.min_support)
        return counts, threshold.checkpoint(eager=True)

    @cached_property
    def threshold(self) -> DataFrame:
        return self.counts_and_threshold[1]

    @cached_property
    def threshold_values(self) -> tuple[int, int]:
        row = self.threshold.first()
        return int(row["n_txn"]), int(row["min_count"])

    @cached_property
    def item_counts(self) -> DataFrame:
        return self.counts_and_threshold[0]

    @cached_property
    def frequent(self) -> DataFrame:
        return self.dictionary_and_frequent[1]

    @cached_property
    def dictionary_and_frequent(self) -> tuple[ItemDictionary, DataFrame]:
        freq = support.frequent_items(self.item_counts, self.threshold).checkpoint(eager=True)
        return build_dictionary(freq, self.vocab_limit, materialize=False), freq

    @cached_property
    def dictionary(self) -> ItemDictionary:
        return self.dictionary_and_frequent[0]

    @property
    def m(self) -> int:
        return self.dictionary.size

    @cached_property
    def pruned(self) -> DataFrame:
        if self.tx is None:
            raise ValueError("pruned transactions need the baskets")
        return transactions.prune_transactions(self.tx, self.dictionary)

    @cached_property
    def encoded(self) -> DataFrame:
        return encoding.encode_transactions(self.pruned, self.dictionary)

    @cached_property
    def patterns(self) -> DataFrame:
        if self.long_items is not None:
            found = encoding.pattern_counts_long(self._source, self.keys, "item", self.dictionary)
        else:
            located = encoding.with_positions(self.tx, self.dictionary).where(F.size("positions") > 0)
            found = encoding.pattern_counts(located, self.m)
        return found.checkpoint(eager=True)

    @cached_property
    def histogram(self) -> DataFrame:
        return lengths.length_histogram(self.patterns)

    @cached_property
    def feasible(self) -> DataFrame:
        return lengths.feasible_lengths(self.histogram, self.threshold)

    @cached_property
    def bound_frame(self) -> DataFrame:
        return lengths.max_itemset_length(self.feasible)

    @cached_property
    def bound(self) -> int | None:
        return self.bound_frame.first()["max_k"]

    @property
    def top(self) -> int | None:
        return cand.effective_max_len(self.bound, self.max_len)

    @property
    def candidate_total(self) -> int:
        return cand.candidate_total(self.m, self.top)

    @cached_property
    def candidate_dictionary(self) -> DataFrame:
        return cand.candidate_dictionary(self.dictionary)

    @cached_property
    def candidates(self) -> DataFrame:
        return cand.generate_candidates(self.dictionary, self.bound, self.max_len,
                                        self.max_candidates, self.spark)

    def encoded_candidates(self) -> DataFrame:
        return encoding.encode_candidates(self.candidates, self.m)

    def candidate_supports(self) -> DataFrame:
        top = self.top or 0
        return counting.candidate_support_counts(self.candidates, self.patterns, min(top, self.m))

    def frequent_pairs(self) -> DataFrame:
        _, min_count = self.threshold_values
        return counting.frequent_pairs(self.patterns, self.candidate_dictionary, self.dictionary,
                                       min_count)

    def candidate_count_estimate(self) -> DataFrame:
        m_frame = self.frequent.agg(F.count(F.lit(1)).cast("bigint").alias("m"))
        stats = m_frame.crossJoin(self.bound_frame)
        return cand.candidate_count_estimate(stats)

    def tables(self) -> dict[str, DataFrame]:
        """The seven result tables of a mining run, ready for ``write_results``."""
        candidates = self.encoded_candidates()
        return {
            "frequent_items": self.frequent,
            "pruned": self.pruned,
            "patterns": self.patterns,
            "histogram": self.histogram,
            "feasible": self.feasible,
            "candidates": candidates.select("k", "items"),
            "candidate_bitmaps": candidates.select("k", "bitmap"),
        }
