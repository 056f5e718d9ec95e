"""Score texts with a hierarchical Pitman-Yor bigram language model trained on the corpus.

In Chinese restaurant process (CRP) terms, each context word has a restaurant over the words that follow
it. Their tables are the customers of one shared parent restaurant with a uniform base distribution.
Each token's probability is averaged over several Gibbs samples of the seating arrangement.

Every training word is both a target (a CRP dish) and a context. Words are hash-partitioned into buckets,
where IDs are assigned, counts are aggregated and auxiliary variables are sampled. Values for common
words are broadcast, while values for the remaining (tail) words are looked up with a join.
Both paths return the same values, so the model does not depend on how many words are broadcast.

There are too many bigrams to collect to the driver. Texts are encoded and checkpointed once as blocks.
Each block's distinct bigrams are sharded by bigram hash, so that frequent words and frequent bigrams
do not cause skew. Gibbs sweeps run over the shards, and the resulting bigram probabilities are
joined back to the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
)
from pyspark.sql.types import ArrayType, StructType

from tripline.llm.arrays import (
    compress,
    decompress,
    distinct,
    from_blobs,
    lookup_sorted,
    mix64,
    counts_to_offsets,
    row_sums,
    to_blobs,
    to_lists,
)
from tripline.llm.memory import Batches, releasing
from tripline.llm.seating import PitmanYorParams
from tripline.llm.stirling import log_stirling
from tripline.llm.texts import Words, text_slices
from tripline.operators.frames import checkpoint, checkpoint_with_metrics, union_all

_END_HASH = 0
_UNKNOWN = 0
_BLOCK_BYTES = 1 << 23
_SHARD_TOKENS = 500_000
_SWEEP_TASK_TOKENS = 256 * _SHARD_TOKENS
_BUCKET_WORDS = 1 << 16


@dataclass(frozen=True)
class PitmanYorSettings:
    """Model priors, the number of words to broadcast rather than join, and the Gibbs chain length."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.85, strength=100.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10.0)
    common_words: int = 1 << 19
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _Vocabulary(NamedTuple):
    """Corpus totals and the layout of symbols (integer word IDs).

    A word's symbol is ``rank * buckets + bucket``, where words are ranked from 1 within each bucket by
    descending count. Symbol 0 is the unknown word, and symbols below ``common`` are the common words.
    """

    tokens: int
    words: int
    buckets: int
    ranks: int
    common: int

    @property
    def symbols(self) -> int:
        return self.ranks * self.buckets

    @property
    def has_tail(self) -> bool:
        return self.common < self.symbols

    @property
    def common_ranks(self) -> int:
        return -(-self.common // self.buckets)

    def addresses(self, symbols: np.ndarray) -> np.ndarray:
        """Convert symbols to addresses that sort by (bucket, rank)."""
        ranks, buckets = np.divmod(symbols, self.buckets)
        return buckets * self.ranks + ranks

    def by_symbol(
        self, bucket_heads: pa.Table, column: str, dtype: type, width: int
    ) -> np.ndarray:
        """Build one row of values per common symbol from blobs holding each bucket's top ranks."""
        values = np.zeros((self.common_ranks, self.buckets, width), dtype)
        for bucket, blob in zip(
            bucket_heads["bucket"].to_pylist(), bucket_heads[column].to_pylist()
        ):
            head_values = np.frombuffer(blob, dtype).reshape(-1, width)
            values[: len(head_values), bucket] = head_values
        return values.reshape(-1, width)[: self.common]


class _DistributedWordValues(NamedTuple):
    """Per-word values, split into a broadcast for common words and per-shard lookup responses for tail words.

    The broadcast also holds the sum of the last value column over all words.
    """

    common: Broadcast
    replies: DataFrame


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token appended to each text, and the text offsets."""
    hashes, lengths = [], []
    for _, chunk in text_slices(texts):
        words = Words(chunk, lower=True)
        hashes.append(
            np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_HASH)
        )
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(hashes), counts_to_offsets(np.concatenate(lengths))


def _count_words(
    train_docs: DataFrame, common_words: int
) -> tuple[DataFrame, _Vocabulary]:
    """Count words and build the lexicon: one row per bucket, holding word hashes and counts in rank order."""

    @releasing
    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in text_slices(batch["text"], 2 * _BLOCK_BYTES):
                yield pa.record_batch(
                    list(np.unique(_hash_tokens(texts)[0], return_counts=True)),
                    ["word", "seen"],
                )

    def rank_words(words: pa.Table) -> pa.Table:
        words = words.sort_by([("seen", "descending"), ("word", "ascending")])
        entries = np.roll(
            np.column_stack([words["word"].to_numpy(), words["seen"].to_numpy()]),
            1,
            axis=0,
        )
        return pa.table(
            {
                "bucket": words["bucket"][:1],
                "ranks": [len(entries)],
                "entries": [entries.tobytes()],
            }
        )

    counts = (
        train_docs.mapInArrow(count_tokens, "word long, seen long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"))
    )
    counts = checkpoint(counts)
    n_tokens, n_words = counts.selectExpr("coalesce(sum(seen), 0)", "count(*)").first()
    n_buckets = n_words // _BUCKET_WORDS + 1
    placeholders = train_docs.sparkSession.range(n_buckets).selectExpr(
        "0L AS word", "0L AS seen", "id AS bucket"
    )
    lexicon, metrics = checkpoint_with_metrics(
        counts.withColumn("bucket", pmod("word", lit(n_buckets)))
        .unionByName(placeholders)
        .groupBy("bucket")
        .applyInArrow(rank_words, "bucket long, ranks long, entries binary"),
        ranks="max(ranks)",
    )
    n_symbols = metrics["ranks"] * n_buckets
    if n_symbols**2 >= 1 << 63:
        raise ValueError(
            f"the pairs of {n_words} distinct words cannot be numbered in 64 bits"
        )
    return lexicon, _Vocabulary(
        n_tokens, n_words, n_buckets, metrics["ranks"], min(common_words, n_symbols)
    )


def _broadcast_common_words(lexicon: DataFrame, vocabulary: _Vocabulary) -> Broadcast:
    """Broadcast the common words' sorted hashes, the matching symbols, and counts indexed by symbol."""
    bucket_heads = lexicon.select(
        "bucket", substring("entries", 1, 16 * vocabulary.common_ranks).alias("entries")
    )
    hashes, counts = vocabulary.by_symbol(
        bucket_heads.toArrow(), "entries", np.int64, 2
    ).T
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(hashes[symbols])]
    return lexicon.sparkSession.sparkContext.broadcast(
        (hashes[symbols], symbols, counts.copy())
    )


def _join_lookup_responses(
    rows: DataFrame, key: str, responses: Sequence[DataFrame], vocabulary: _Vocabulary
) -> DataFrame:
    """Left-join lookup responses on ``key`` as a ``replies`` array, ordered by source DataFrame and then bucket."""
    empty_array = array().cast("array<binary>")
    if not (responses and vocabulary.has_tail):
        return rows.withColumn("replies", empty_array)
    responses_by_key = (
        union_all(
            df.withColumn("part", lit(index)) for index, df in enumerate(responses)
        )
        .groupBy(key)
        .agg(
            expr(
                "sort_array(collect_list(struct(part, bucket, reply))).reply AS replies"
            )
        )
    )
    return rows.join(responses_by_key.hint("shuffle_hash"), key, "left").withColumn(
        "replies", coalesce("replies", empty_array)
    )


def _store_blocks(
    docs: DataFrame, vocabulary: _Vocabulary, common_lexicon: Broadcast
) -> tuple[DataFrame, int]:
    """Encode and checkpoint the texts as blocks, and return them with the total token count.

    A common word's code is its symbol. Higher codes are block-local and refer to the word hashes
    that still need to be looked up in the lexicon.
    """

    @releasing
    def encode_blocks(batches: Batches) -> Batches:
        common_hashes, common_symbols, _ = common_lexicon.value
        for batch in batches:
            for rows, texts in text_slices(batch["text"], _BLOCK_BYTES):
                hashes, offsets = _hash_tokens(texts)
                first_indices, inverse = distinct(hashes)
                unique_hashes = hashes[first_indices]
                codes = lookup_sorted(common_hashes, common_symbols, unique_hashes, -1)
                tail_indices = np.flatnonzero(codes < 0)
                tail_indices = tail_indices[
                    np.argsort(
                        unique_hashes[tail_indices] % vocabulary.buckets, kind="stable"
                    )
                ]
                codes[tail_indices] = vocabulary.common + np.arange(len(tail_indices))
                bucket_ids, sizes = np.unique(
                    unique_hashes[tail_indices] % vocabulary.buckets, return_counts=True
                )
                fields = {
                    "learned": batch["learned"][rows],
                    "lengths": np.diff(offsets),
                    "buckets": bucket_ids,
                    "asked": to_blobs(
                        unique_hashes[tail_indices], counts_to_offsets(sizes)
                    ),
                    "doc_ids": batch["doc_id"][rows],
                }
                list_columns = {
                    name: to_lists(values, np.array([0, len(values)]))
                    for name, values in fields.items()
                }
                yield pa.record_batch(
                    {
                        "tokens": [len(hashes)],
                        "codes": [compress(codes[inverse])],
                        **list_columns,
                    }
                )

    schema = StructType.fromDDL(
        "tokens long, codes binary, learned array<boolean>, lengths array<long>,"
        " buckets array<long>, asked array<binary>"
    ).add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    blocks, metrics = checkpoint_with_metrics(
        docs.mapInArrow(encode_blocks, schema).withColumn(
            "block", monotonically_increasing_id()
        ),
        tokens="coalesce(sum(tokens), 0)",
    )
    return blocks, metrics["tokens"]


def _lookup_tail_words(
    blocks: DataFrame, lexicon: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Add a ``replies`` column with the symbol and count of each tail word in the block."""

    def lookup_words(bucket: pa.Table, requests: pa.Table) -> pa.Table:
        hashes, counts = from_blobs(bucket["entries"], np.int64)[0].reshape(-1, 2).T
        requested_hashes, offsets = from_blobs(requests["asked"], np.int64)
        hash_order = np.argsort(hashes[1:]) + 1
        ranks = lookup_sorted(hashes[hash_order], hash_order, requested_hashes, 0)
        symbols = np.where(
            ranks > 0,
            ranks * vocabulary.buckets + bucket["bucket"][0].as_py(),
            _UNKNOWN,
        )
        entries = np.column_stack([symbols, counts[ranks]]).ravel()
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "reply": to_blobs(entries, 2 * offsets),
            }
        )

    responses = []
    if vocabulary.has_tail:
        requests = blocks.selectExpr(
            "block", "inline(arrays_zip(buckets, asked))"
        ).toDF("block", "bucket", "asked")
        cogrouped = lexicon.groupBy("bucket").cogroup(requests.groupBy("bucket"))
        responses.append(
            checkpoint(
                cogrouped.applyInArrow(
                    lookup_words, "block long, bucket long, reply binary"
                )
            )
        )
    return _join_lookup_responses(
        blocks.drop("buckets", "asked"), "block", responses, vocabulary
    )


class _BlockPairs:
    """A block's distinct (context, symbol) bigrams sorted by shard, with the bigram index of each token."""

    def __init__(
        self,
        blocks: pa.RecordBatch | pa.Table,
        row: int,
        vocabulary: _Vocabulary,
        shards: int,
    ) -> None:
        self.codes = decompress(blocks["codes"][row])
        self.offsets = counts_to_offsets(blocks["lengths"][row].values.to_numpy())
        tail_symbols, tail_counts = (
            from_blobs(blocks["replies"][row].values, np.int64)[0].reshape(-1, 2).T
        )
        # If the vocabulary has no tail, the lookup is skipped and all non-common codes map to the unknown word.
        self.tail_counts = np.append(tail_counts, 0)
        symbols = np.concatenate(
            [np.arange(vocabulary.common), tail_symbols, [_UNKNOWN]]
        ).take(self.codes, mode="clip")
        # No word follows the end token within a text, so it doubles as the start-of-text context.
        pairs, inverse = np.unique(
            np.roll(symbols, 1) * vocabulary.symbols + symbols, return_inverse=True
        )
        shard_ids = (mix64(pairs.view(np.uint64)) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty(len(order), np.int64)
        inverse_order[order] = np.arange(len(order))
        self.pairs = pairs[order]
        self.shards = shard_ids[order]
        self.pair_of_token = inverse_order[inverse]


def _store_shards(blocks: DataFrame, vocabulary: _Vocabulary, shards: int) -> DataFrame:
    """Checkpoint one row per shard with its sorted bigrams, their training counts, and the ones each block needs."""

    @releasing
    def partition_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                block = _BlockPairs(batch, row, vocabulary, shards)
                train_mask = np.repeat(
                    batch["learned"][row].values.to_numpy(zero_copy_only=False),
                    np.diff(block.offsets),
                )
                counts = np.bincount(
                    block.pair_of_token[train_mask], minlength=len(block.pairs)
                )
                shard_ids, sizes = np.unique(block.shards, return_counts=True)
                yield pa.record_batch(
                    {
                        "shard": shard_ids.astype(np.int64),
                        "block": pa.repeat(batch["block"][row], len(sizes)),
                        "pairs": to_blobs(block.pairs, counts_to_offsets(sizes)),
                        "counts": to_blobs(
                            counts.astype(np.int32), counts_to_offsets(sizes)
                        ),
                    }
                )

    def merge_pair_counts(partial_counts: pa.Table) -> pa.Table:
        requested_pairs, offsets = from_blobs(partial_counts["pairs"], np.int64)
        pairs, positions = np.unique(requested_pairs, return_inverse=True)
        counts = np.bincount(
            positions, from_blobs(partial_counts["counts"], np.int32)[0]
        )
        return pa.table(
            {
                "shard": partial_counts["shard"][:1],
                "pair_steps": [compress(np.diff(pairs, prepend=0))],
                "counts": [compress(counts)],
                "blocks": [partial_counts["block"].to_numpy()],
                "offsets": [offsets],
                "position_steps": [compress(np.diff(positions, prepend=0))],
            }
        )

    schema = "shard long, pair_steps binary, counts binary, blocks array<long>, offsets array<long>, position_steps binary"
    partial_counts = blocks.select(
        "block", "codes", "replies", "lengths", "learned"
    ).mapInArrow(partition_pairs, "shard long, block long, pairs binary, counts binary")
    return checkpoint(
        partial_counts.groupBy("shard").applyInArrow(merge_pair_counts, schema)
    )


class _ShardSeating:
    """CRP seating state for the bigrams in one shard.

    Table counts are deterministic given a sweep's auxiliary variables and seed, so they are not stored.
    ``contexts`` and ``dishes`` index into the common symbols followed by the shard's ``tail`` addresses.
    """

    def __init__(
        self, shards: pa.RecordBatch, row: int, vocabulary: _Vocabulary
    ) -> None:
        self.shard = shards["shard"][row].as_py()
        word_ids = np.stack(
            np.divmod(
                np.cumsum(decompress(shards["pair_steps"][row])), vocabulary.symbols
            )
        )
        in_tail = word_ids >= vocabulary.common
        self.tail, tail_indices = np.unique(
            vocabulary.addresses(word_ids[in_tail]), return_inverse=True
        )
        word_ids[in_tail] = vocabulary.common + tail_indices
        self.contexts, self.dishes = word_ids
        self.customers = decompress(shards["counts"][row])
        self.unread = from_blobs(shards["replies"][row].values, np.float32)[0]

    def read(self, broadcast_values: Broadcast) -> tuple[np.ndarray, ...]:
        """Consume the next word values and return each bigram's context values, then its parent probability."""
        common_values, total_weight = broadcast_values.value
        tail_values, self.unread = np.split(
            self.unread, [len(self.tail) * len(common_values)]
        )
        *context_values, weights = np.concatenate(
            [common_values, tail_values.reshape(-1, len(common_values)).T], axis=1
        )
        return *(values[self.contexts] for values in context_values), weights[
            self.dishes
        ] / np.float64(total_weight)

    def tables(
        self,
        aux_vars: Broadcast | None,
        sweep: int,
        stirling: np.ndarray,
        settings: PitmanYorSettings,
    ) -> np.ndarray:
        """Sample table counts given a sweep's auxiliary variables, or use one table per observed bigram if None."""
        if aux_vars is None:
            return self.customers.clip(max=1)
        new_table_weights, parent_probs = self.read(aux_vars)
        rng = np.random.default_rng([settings.seed, sweep, self.shard, 1])
        return settings.contexts.draw_tables(
            self.customers, new_table_weights * parent_probs, stirling, rng
        )


def _run_gibbs_sweep(
    shards: DataFrame,
    vocabulary: _Vocabulary,
    settings: PitmanYorSettings,
    sweep: int,
    aux_vars: _DistributedWordValues | None,
) -> DataFrame:
    """Resample every bigram's table count and emit partial per-word totals keyed by bucket.

    Each word has three totals: customers and tables as a context, and tables as a target. Tail word
    totals are emitted per shard and double as that shard's lookup requests. Common word totals are
    pre-aggregated per task and have a null ``shard``.
    """
    common_aux_vars = aux_vars and aux_vars.common

    def build_totals_batch(
        shard_id: int | None, addresses: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        buckets, ranks = np.divmod(addresses, vocabulary.ranks)
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "shard": pa.repeat(pa.scalar(shard_id, pa.int64()), len(sizes)),
                "ranks": to_blobs(ranks.astype(np.int32), counts_to_offsets(sizes)),
                "totals": to_blobs(
                    totals.T.ravel(), len(totals) * counts_to_offsets(sizes)
                ),
            }
        )

    @releasing
    def compute_partial_totals(batches: Batches) -> Batches:
        common_totals = np.zeros((3, vocabulary.common), np.int64)
        stirling = log_stirling(settings.contexts.discount)
        for batch in batches:
            for row in range(len(batch)):
                seating = _ShardSeating(batch, row, vocabulary)
                table_counts = seating.tables(
                    common_aux_vars, sweep, stirling, settings
                )
                totals = np.zeros((3, vocabulary.common + len(seating.tail)), np.int64)
                np.add.at(totals[0], seating.contexts, seating.customers)
                np.add.at(totals[1], seating.contexts, table_counts)
                np.add.at(totals[2], seating.dishes, table_counts)
                common_totals += totals[:, : vocabulary.common]
                yield build_totals_batch(
                    seating.shard, seating.tail, totals[:, vocabulary.common :]
                )
        addresses = vocabulary.addresses(np.arange(vocabulary.common))
        order = np.argsort(addresses)
        yield build_totals_batch(None, addresses[order], common_totals[:, order])

    # Each task emits totals for all common symbols. Amortize that over many shards while keeping retries cheap.
    n_partitions = max(
        shards.sparkSession.sparkContext.defaultParallelism,
        vocabulary.tokens // _SWEEP_TASK_TOKENS,
    )
    return (
        _join_lookup_responses(
            shards.select("shard", "pair_steps", "counts"),
            "shard",
            aux_vars and [aux_vars.replies],
            vocabulary,
        )
        .coalesce(n_partitions)
        .mapInArrow(
            compute_partial_totals,
            "bucket long, shard long, ranks binary, totals binary",
        )
    )


def _seat_parent(
    partial_totals: DataFrame,
    vocabulary: _Vocabulary,
    settings: PitmanYorSettings,
    sweep: int,
    new_table_weight: float,
) -> tuple[DataFrame, int]:
    """Aggregate per-word totals and sample the parent's table counts.

    Returns one row per bucket (word totals, parent table counts and the shards' lookup requests)
    and the total number of parent tables.
    """

    def sample_parent_tables(partials: pa.Table) -> pa.Table:
        bucket = partials["bucket"][0].as_py()
        ranks = from_blobs(partials["ranks"], np.int32)[0]
        totals = np.zeros((4, vocabulary.ranks), np.int64)
        for sums, partial_sums in zip(
            totals, from_blobs(partials["totals"], np.int64)[0].reshape(-1, 3).T
        ):
            np.add.at(sums, ranks, partial_sums)
        rng = np.random.default_rng([settings.seed, sweep, bucket, 2])
        table_weights = np.full(
            vocabulary.ranks, new_table_weight / (vocabulary.words + 1)
        )
        totals[3] = settings.parent.draw_tables(
            totals[2], table_weights, log_stirling(settings.parent.discount), rng
        )
        requests = partials.select(["shard", "ranks"]).drop_null()
        requested_ranks, offsets = from_blobs(requests["ranks"], np.int32)
        return pa.table(
            {
                "bucket": [bucket],
                "tables": [totals[3].sum()],
                "totals": [compress(totals.ravel())],
                "shards": to_lists(
                    requests["shard"].to_numpy(), np.array([0, len(requests)])
                ),
                "offsets": [offsets],
                "rank_steps": [compress(np.diff(requested_ranks, prepend=0))],
            }
        )

    schema = "bucket long, tables long, totals binary, shards array<long>, offsets array<long>, rank_steps binary"
    buckets, metrics = checkpoint_with_metrics(
        partial_totals.groupBy("bucket").applyInArrow(sample_parent_tables, schema),
        tables="coalesce(sum(tables), 0)",
    )
    return buckets, metrics["tables"]


def _compute_predictive_weights(
    settings: PitmanYorSettings, base: float, bucket: int, totals: np.ndarray
) -> list[np.ndarray]:
    """Return the context normalizers, context backoff weights and parent word weights, indexed by rank.

    ``base`` is the weight the uniform base distribution gives to each known word and to the single unknown word.
    """
    context_customers, context_tables, parent_customers, parent_tables = totals
    is_word = parent_customers > 0
    is_word[0] = bucket == _UNKNOWN
    parent_weights = (
        parent_customers - settings.parent.discount * parent_tables + base * is_word
    )
    return [
        settings.contexts.strength + context_customers,
        settings.contexts.backoff(context_tables),
        parent_weights,
    ]


def _sample_auxiliary_variables(
    settings: PitmanYorSettings,
    base: float,
    sweep: int,
    bucket: int,
    totals: np.ndarray,
) -> list[np.ndarray]:
    """Sample the next sweep's context new-table weights and unnormalized parent Dirichlet weights, indexed by rank."""
    rng = np.random.default_rng([settings.seed, sweep, bucket, 3])
    parent_weights = _compute_predictive_weights(settings, base, bucket, totals)[-1]
    return [settings.contexts.draw_openness(totals[1], rng), rng.gamma(parent_weights)]


def _distribute_word_values(
    buckets: DataFrame, vocabulary: _Vocabulary, width: int, value_fn: Callable
) -> _DistributedWordValues:
    """Compute ``width`` values per word with ``value_fn(bucket, totals)`` and distribute them to the shards."""

    def compute_bucket_values(batch: pa.RecordBatch, row: int) -> np.ndarray:
        totals = decompress(batch["totals"][row]).reshape(-1, vocabulary.ranks)
        return np.column_stack(value_fn(batch["bucket"][row].as_py(), totals)).astype(
            np.float32
        )

    def extract_common_values(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                values = compute_bucket_values(batch, row)
                yield pa.record_batch(
                    {
                        "bucket": batch["bucket"][row : row + 1],
                        "total": [values[:, -1].sum(dtype=np.float64)],
                        "values": [values[: vocabulary.common_ranks].tobytes()],
                    }
                )

    @releasing
    def lookup_tail_values(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                values = compute_bucket_values(batch, row)[
                    np.cumsum(decompress(batch["rank_steps"][row]))
                ]
                shard_ids = batch["shards"][row].values
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "bucket": pa.repeat(batch["bucket"][row], len(shard_ids)),
                        "reply": to_blobs(
                            values.ravel(),
                            width * batch["offsets"][row].values.to_numpy(),
                        ),
                    }
                )

    bucket_heads = (
        buckets.select("bucket", "totals")
        .mapInArrow(extract_common_values, "bucket long, total double, values binary")
        .toArrow()
    )
    broadcast_payload = vocabulary.by_symbol(
        bucket_heads, "values", np.float32, width
    ).T.copy(), math.fsum(bucket_heads["total"].to_pylist())
    return _DistributedWordValues(
        buckets.sparkSession.sparkContext.broadcast(broadcast_payload),
        buckets.mapInArrow(lookup_tail_values, "shard long, bucket long, reply binary"),
    )


def _run_gibbs_chain(
    shards: DataFrame, vocabulary: _Vocabulary, settings: PitmanYorSettings
) -> dict[int, tuple[_DistributedWordValues, _DistributedWordValues]]:
    """Alternate shard and parent updates; return auxiliary variables and predictive weights per post-burn-in sweep."""
    rng = np.random.default_rng(settings.seed)
    last_sweep = settings.burn_in + settings.samples
    aux_vars = None
    parent_tables = vocabulary.words
    samples = {}
    for sweep in range(last_sweep + 1):
        partial_totals = _run_gibbs_sweep(shards, vocabulary, settings, sweep, aux_vars)
        new_table_weight = settings.parent.draw_openness(parent_tables, rng)
        buckets, parent_tables = _seat_parent(
            partial_totals, vocabulary, settings, sweep, new_table_weight
        )
        base = settings.parent.backoff(parent_tables) / (vocabulary.words + 1)
        if sweep > settings.burn_in:
            samples[sweep] = aux_vars, _distribute_word_values(
                buckets,
                vocabulary,
                3,
                partial(_compute_predictive_weights, settings, base),
            )
        if sweep < last_sweep:
            aux_vars = _distribute_word_values(
                buckets,
                vocabulary,
                2,
                partial(_sample_auxiliary_variables, settings, base, sweep),
            )
    return samples


def _compute_pair_log_probs(
    shards: DataFrame, vocabulary: _Vocabulary, settings: PitmanYorSettings
) -> DataFrame:
    """Return the log10 mean predictive probability of each requested bigram, with one row per (block, shard)."""
    samples = _run_gibbs_chain(shards, vocabulary, settings)
    sample_broadcasts = [
        (sweep, aux_vars.common, predictive.common)
        for sweep, (aux_vars, predictive) in samples.items()
    ]

    @releasing
    def score_pairs(batches: Batches) -> Batches:
        stirling = log_stirling(settings.contexts.discount)
        for batch in batches:
            for row in range(len(batch)):
                seating = _ShardSeating(batch, row, vocabulary)
                prob_sums = 0.0
                for sweep, aux_vars, predictive in sample_broadcasts:
                    table_counts = seating.tables(aux_vars, sweep, stirling, settings)
                    normalizers, backoff, parent_probs = seating.read(predictive)
                    prob_sums += (
                        seating.customers
                        - settings.contexts.discount * table_counts
                        + backoff * parent_probs
                    ) / normalizers
                log_probs = np.log10(prob_sums / len(sample_broadcasts)).astype(
                    np.float32
                )
                positions = np.cumsum(decompress(batch["position_steps"][row]))
                block_ids = batch["blocks"][row].values
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "shard": pa.repeat(batch["shard"][row], len(block_ids)),
                        "scores": to_blobs(
                            log_probs[positions],
                            batch["offsets"][row].values.to_numpy(),
                        ),
                    }
                )

    responses = [
        word_values.replies for sample in samples.values() for word_values in sample
    ]
    shards_with_responses = _join_lookup_responses(
        shards, "shard", responses, vocabulary
    )
    # Checkpoint so the shard and response shuffle data is freed before the blocks are shuffled to join the scores.
    return checkpoint(
        shards_with_responses.mapInArrow(
            score_pairs, "block long, shard long, scores binary"
        )
    )


def _score_blocks(
    blocks: DataFrame,
    pair_scores: DataFrame,
    vocabulary: _Vocabulary,
    common_lexicon: Broadcast,
    shards: int,
) -> DataFrame:
    """Aggregate token-level scores and counts per document."""

    def score_block(block: pa.Table, block_scores: pa.Table) -> pa.Table:
        pairs = _BlockPairs(block, 0, vocabulary, shards)
        log_probs = from_blobs(block_scores.sort_by("shard")["scores"], np.float32)[0]
        log_counts = np.log10(
            np.append(common_lexicon.value[2], pairs.tail_counts) + 1
        ).take(pairs.codes, mode="clip")
        return pa.table(
            {
                "learned": block["learned"][0].values,
                "n_tokens": np.diff(pairs.offsets),
                "n_known": row_sums(log_counts > 0, pairs.offsets),
                "log_counts": row_sums(log_counts, pairs.offsets, np.float64),
                "score": row_sums(
                    log_probs[pairs.pair_of_token], pairs.offsets, np.float64
                ),
                "doc_id": block["doc_ids"][0].values,
            }
        )

    schema = StructType.fromDDL(
        "learned boolean, n_tokens long, n_known long, log_counts double, score double"
    )
    schema.add("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    return (
        blocks.groupBy("block")
        .cogroup(pair_scores.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Train on the documents matching ``train_filter`` and score every document.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probability under an add-one unigram baseline (``base_score``) and
    under the model (``score``), and the model's ``perplexity``. Results are deterministic.

    Null or empty text has only the end token. Rows where the filter is null are held out. Duplicate rows
    are each used for training and scoring, and texts are never truncated. With no training rows, every
    token maps to the single unknown word and has probability 1. Empty input gives empty output.
    """
    docs = docs.select(
        "doc_id", coalesce(train_filter, lit(False)).alias("learned"), "text"
    )
    lexicon, vocabulary = _count_words(
        docs.where("learned").select("text"), settings.common_words
    )
    common_lexicon = _broadcast_common_words(lexicon, vocabulary)
    blocks, n_tokens = _store_blocks(docs, vocabulary, common_lexicon)
    blocks = _lookup_tail_words(blocks, lexicon, vocabulary)
    n_shards = n_tokens // _SHARD_TOKENS + 1
    pair_scores = _compute_pair_log_probs(
        _store_shards(blocks, vocabulary, n_shards), vocabulary, settings
    )
    log_total = math.log10(vocabulary.tokens + vocabulary.words + 1)
    return (
        _score_blocks(blocks, pair_scores, vocabulary, common_lexicon, n_shards)
        .selectExpr(
            "doc_id",
            "NOT learned AS held_out",
            "n_tokens",
            "n_known",
            f"{vocabulary.tokens}L AS train_tokens",
            f"log_counts - n_tokens * {log_total!r}D AS base_score",
            "score",
        )
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )
