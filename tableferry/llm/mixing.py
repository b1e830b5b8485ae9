"""Mix sources to target weights in fixed-length word blocks, using only built-in Spark functions.

Each source's documents are concatenated and split into blocks. The number of slots each source gets in an output
shard is sampled from a multinomial distribution. Slots are mapped to block indexes through a pseudorandom permutation
that changes every epoch, then joined to the blocks by index. No block is repeated until all others have been used.

Planning shuffles only ids and sizes; the text is joined in once, on demand. No single task processes all sources, or
all documents or shards of one source, so a source can be anything from a web domain to a third of the corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident, literal
from tableferry.llm.documents import (
    WORD,
    bind,
    document_key,
    wrap_rows_with_key,
    text_or_empty,
    extract_words,
)
from tableferry.session import materialize

_SHUFFLE_ROUNDS = 32
_SLOTS_PER_TASK = 50_000


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. ``layout`` holds each document's offset within its source; ``slots`` lists the sampled blocks."""

    rows: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int
    id_column: str
    text_column: str

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row: id, ``size``, ``source_size``, the source's ``target``, the
        number of words ``taken``, ``source``, and the ``shards`` those words were assigned to.
        """
        doc_columns = ["key", "size", "source_size", "target", "source"]
        taken_expr = "sum(greatest(stop - start, 0)) AS taken"
        shards_expr = "sort_array(collect_set(IF(stop > start, shard, NULL))) AS shards"
        usage_df = aggregate(
            self._spans("left"), [*doc_columns, "position"], taken_expr, shards_expr
        )
        empty_docs = self.layout.filter("size = 0").selectExpr(
            *doc_columns, "position", "0L AS taken", "array() AS shards"
        )
        return usage_df.unionByName(empty_docs).selectExpr(
            f"key.id AS {ident(self.id_column)}",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "shards",
        )

    def order(self) -> DataFrame:
        """Return the mix positions (``places``) of each ``id`` in ``documents``, ordered by epoch.

        Each entry is the (shard, slot order, position) of the row's first slot. See ``with_mix_positions``.
        """
        first_slot_expr = "min(struct(shard, slot_order, position)) AS place"
        doc_epochs = aggregate(
            self._spans("inner").filter("stop > start"),
            ["key", "source", "position", "epoch"],
            first_slot_expr,
        )
        positions_expr = (
            "sort_array(collect_list(struct(epoch, place))).place AS places"
        )
        return aggregate(
            doc_epochs.filter("key.id IS NOT NULL"), ["key.id AS id"], positions_expr
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema: one row per sampled document and epoch, with only the sampled words."""
        words = f"regexp_extract_all(row.{ident(self.text_column)}, {literal(WORD + r'[\x20\x09-\x0D]*')}, 0)"
        slices = bind(
            "words",
            words,
            "transform(spans, span -> slice(words, span.start + 1, span.stop - span.start))",
        )
        text = F.expr(
            f"IF(is_whole, row.{ident(self.text_column)}, concat_ws('', flatten({slices})))"
        )
        return (
            self._visits()
            .select(F.col("row").withField(ident(self.text_column), text).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``block`` and ``words``.

        Slots are numbered per shard. Only a source's last block and the slot that completes its target can be partial.
        """
        slice_expr = "named_struct('span', span, 'words', slice(words, span.start + 1, span.stop - span.start))"
        slices = bind(
            "words",
            extract_words(f"row.{ident(self.text_column)}"),
            f"transform(spans, span -> {slice_expr})",
        )
        blocks_df = aggregate(
            self._visits().selectExpr(
                "source", "epoch", "position", f"inline({slices})"
            ),
            ["span.shard", "span.slot_order", "source", "epoch", "span.block"],
            "flatten(sort_array(collect_list(struct(position, words))).words) AS words",
        )
        slot_expr = (
            "row_number() OVER (PARTITION BY shard ORDER BY slot_order) - 1 AS slot"
        )
        return blocks_df.selectExpr(
            "shard", slot_expr, "source", "epoch", "block", "words"
        )

    def _spans(self, how: str) -> DataFrame:
        """Join documents to slots and compute the word range [``start``, ``stop``) that each slot covers."""
        block_words = self.block_words
        block_expr = f"explode(sequence(position DIV {block_words}, (position + size - 1) DIV {block_words})) AS block"
        joined_df = (
            self.layout.filter("size > 0")
            .selectExpr("*", block_expr)
            .join(self.slots, ["stream", "block"], how)
        )
        return joined_df.selectExpr(
            "*",
            f"int(greatest(block * {block_words} - position, 0)) AS start",
            f"int(least(block * {block_words} + coalesce(n_words, 0) - position, size)) AS stop",
        )

    def _visits(self) -> DataFrame:
        """Return one row per document and epoch, with the input row and its sampled spans."""
        doc_epochs = aggregate(
            self._spans("inner").filter("stop > start"),
            ["key", "source", "position", "epoch"],
            "sort_array(collect_list(struct(start, stop, block, shard, slot_order))) AS spans",
            "sum(stop - start) = max(size) AS is_whole",
        )
        return doc_epochs.join(self.rows.dropDuplicates(["key"]), "key")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mix of ``total_share`` times the corpus word count, allocated by each source's ``weight`` in ``weights``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Targets are met to the nearest word. The mix is deterministic for a given input and ``seed``, regardless of
    partitioning.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled; if a source has
    several weights, the highest is used. Documents without words are never sampled. Duplicate rows count as separate
    documents, and long texts span multiple blocks. Other columns may have any name. Empty input yields an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_epochs) < 0:
        raise ValueError(
            "blocks and shards need a positive length, and shares cannot be negative"
        )
    source_expr = f"CAST({ident(source_column)} AS STRING)"
    key = document_key(id_column, text_column, source_expr, f"{source_expr} IS NULL")
    word_count = f"bigint(regexp_count({text_or_empty(text_column)}, {literal(WORD)}))"
    doc_sizes = materialize(
        docs.selectExpr(
            f"{key} AS key", f"{source_expr} AS source", f"{word_count} AS size"
        )
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('Infinity')")
    source_weights = aggregate(
        valid_weights, [f"{source_expr} AS source"], "max(double(weight)) AS weight"
    )
    sources = materialize(
        lookup_join(
            aggregate(doc_sizes, ["source"], "sum(size) AS source_size"),
            source_weights,
            ["source"],
        )
    )
    quotas = materialize(
        _compute_quotas(
            _compute_targets(sources, float(total_share), float(max_epochs)),
            block_words,
        )
    )
    layout = materialize(_layout(doc_sizes, quotas, seed))
    # Otherwise Spark estimates the size of the slots from the few pre-explode rows and broadcasts them at any size.
    slots = materialize(
        _build_slots(
            _allocate_shard_slots(quotas.filter("n_slots > 0"), shard_blocks, seed),
            block_words,
            seed,
        )
    )
    return Mixture(
        wrap_rows_with_key(docs, key),
        layout,
        slots,
        block_words,
        id_column,
        text_column,
    )


def with_mix_positions(
    mixed_docs: DataFrame,
    order: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Join the unordered ``Mixture.documents`` to ``order``, returning id, text and mix position (``place``).

    When a document has several copies, longer ones are assigned to earlier epochs. Null ids get a null position.
    """
    docs = mixed_docs.selectExpr(
        f"{ident(id_column)} AS id", f"{ident(text_column)} AS text"
    )
    copy_rank = "row_number() OVER (PARTITION BY id ORDER BY octet_length(text) DESC, xxhash64(text))"
    joined_df = docs.filter("id IS NOT NULL").join(order, "id", "left")
    positions_df = joined_df.selectExpr(
        "id", "text", f"get(places, {copy_rank} - 1) AS place"
    )
    return positions_df.unionByName(
        docs.filter("id IS NULL"), allowMissingColumns=True
    ).toDF(id_column, text_column, "place")


def permute_index(index: str, count: str, key: str) -> str:
    """Build SQL that maps ``index`` through a permutation of ``0 .. count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), so the permutation is never materialized. Each round
    pairs every index with a partner and swaps the pair based on one pseudorandom bit, giving a bijection for any count.
    """
    partner_expr = f"pmod(pmod(xxhash64({key}, step), {count}) - place, {count})"
    swap_expr = bind(
        "mirror",
        partner_expr,
        f"IF(xxhash64({key}, step, greatest(place, mirror)) < 0, mirror, place)",
    )
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (place, step) -> {swap_expr})"


def _compute_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count, proportional to its weight and capped at ``max_epochs`` times its size.

    The words-per-weight rate is increased until all excess is redistributed. This is Newton's method on a concave sum
    and takes a few aggregations for any number of sources. Sums are exact, so targets do not depend on partitioning.
    """
    total_words, max_weight = sources.selectExpr(
        "sum(source_size)", "coalesce(max(weight), 1)"
    ).first()
    share_expr = f"IF(weight > 0, greatest(CAST(weight / {literal(max_weight)} AS DECIMAL(26, 25)), 1E-25BD), NULL) AS share"
    weighted_df = sources.selectExpr(
        "*", share_expr, f"source_size * {literal(max_epochs)} AS ceiling"
    )
    rate = 0.0
    while True:
        allocation = f"double(share) * {literal(rate)}"
        capped_words, uncapped_shares = weighted_df.selectExpr(
            f"sum(IF(ceiling <= {allocation}, source_size, 0))",
            f"sum(IF(ceiling > {allocation}, share, NULL))",
        ).first()
        next_rate = (
            (total_share * total_words - max_epochs * capped_words)
            / float(uncapped_shares)
            if uncapped_shares
            else rate
        )
        if next_rate <= rate:
            return weighted_df.selectExpr(
                "source",
                "source_size",
                f"least(ceiling, coalesce({allocation}, 0)) AS target",
            )
        rate = next_rate


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's ``stream`` id, word quota and slot count, with one weighted-sampling ticket per slot."""
    last_epoch_slots = f"(quota % source_size + {block_words - 1}) DIV {block_words}"
    quotas = targets.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_words - 1}) DIV {block_words} AS n_blocks",
    ).selectExpr(
        "*",
        f"IF(quota > 0, quota DIV source_size * n_blocks + {last_epoch_slots}, 0) AS n_slots",
    )
    bucket_expr = f"pmod(xxhash64(source), {math.isqrt(targets.count()) + 1})"
    return _exclusive_prefix_sums(
        quotas, [], bucket_expr, "source", stream="1", first_ticket="n_slots"
    )


def _layout(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents pseudorandomly and compute their starting word offsets (``position``)."""
    bucket_expr = f"pmod(xxhash64({seed}, key), {math.isqrt(doc_sizes.count()) + 1})"
    positions_df = _exclusive_prefix_sums(
        doc_sizes, ["source"], bucket_expr, "key", position="size"
    )
    return lookup_join(
        positions_df,
        quotas.select("source", "stream", "source_size", "target"),
        ["source"],
    )


def _exclusive_prefix_sums(
    df: DataFrame, keys: list[str], bucket_expr: str, order_by: str, **sum_exprs: str
) -> DataFrame:
    """Add exclusive prefix sums of ``sum_exprs``, partitioned by ``keys`` and ordered by bucket, then ``order_by``.

    One window sums within each bucket and another across a group's buckets. With about sqrt(n) buckets for n rows,
    no window partition holds more than about sqrt(n) rows.
    """
    bucketed_df = df.selectExpr("*", f"{bucket_expr} AS bucket")
    bucket_keys = [*keys, "bucket"]
    group_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY bucket" if keys else "ORDER BY bucket"
    )
    bucket_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    totals = aggregate(
        bucketed_df,
        bucket_keys,
        *(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items()),
    )
    offsets = totals.selectExpr(
        *bucket_keys,
        *(
            f"sum({name}) OVER ({group_window}) - {name} AS {name}_start"
            for name in sum_exprs
        ),
    )
    local_sums = (
        f"sum({expr}) OVER ({bucket_window}) - {expr} AS {name}"
        for name, expr in sum_exprs.items()
    )
    joined_df = lookup_join(
        bucketed_df.selectExpr("*", *local_sums), offsets, bucket_keys
    )
    return joined_df.selectExpr(
        *df.columns, *(f"{name}_start + {name} AS {name}" for name in sum_exprs)
    )


def _allocate_shard_slots(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Allocate a range [``first_slot``, ``end_slot``) of each source's slots to each shard.

    Every position in a shard samples a ticket uniformly, so the shard's per-source counts are multinomial. Sampling
    noise would leave a source above or below its quota, so its cumulative count is rescaled to match the quota exactly.
    """
    n_tickets, n_sources = quotas.selectExpr(
        "coalesce(sum(n_slots), 1)", "greatest(count(*), 1)"
    ).first()
    # Match tickets to sources with a binned range join. With at least one bin per source, a bin averages two sources.
    bin_size = min(math.isqrt(n_tickets), n_tickets // n_sources)
    bins_expr = f"explode(sequence(first_ticket DIV {bin_size}, (first_ticket + n_slots - 1) DIV {bin_size})) AS cell"
    draws = (
        quotas.sparkSession.range(n_tickets)
        .selectExpr(
            f"id DIV {shard_blocks} AS shard",
            f"pmod(xxhash64({seed}, id), {n_tickets}) AS ticket",
        )
        .selectExpr("*", f"ticket DIV {bin_size} AS cell")
        .join(quotas.selectExpr("stream", "first_ticket", "n_slots", bins_expr), "cell")
        .filter("ticket >= first_ticket AND ticket < first_ticket + n_slots")
        .select("stream", "shard")
    )
    # Add one draw per source so that a small source that was never sampled still gets a shard.
    extra_draws = quotas.selectExpr(
        "stream",
        f"pmod(xxhash64({seed}, source), {n_tickets}) DIV {shard_blocks} AS shard",
    )
    counts = materialize(
        aggregate(draws.unionByName(extra_draws), draws.columns, "count(*) AS drawn")
    )
    bucket_expr = f"shard DIV {math.isqrt(n_tickets // shard_blocks) + 1}"
    totals = quotas.join(
        aggregate(counts, ["stream"], "sum(drawn) AS in_all"), "stream"
    )
    slot_ranges = lookup_join(
        _exclusive_prefix_sums(
            counts, ["stream"], bucket_expr, "shard", so_far="drawn"
        ),
        totals,
        ["stream"],
    ).selectExpr(
        "*",
        "floor(so_far / in_all * n_slots) AS first_slot",
        "floor((so_far + drawn) / in_all * n_slots) AS end_slot",
    )
    return slot_ranges.filter("end_slot > first_slot").repartition(
        math.ceil(n_tickets / _SLOTS_PER_TASK)
    )


def _build_slots(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Build one row per slot. A source's partial final block stays last in each epoch so quotas can be met exactly."""
    n_full_blocks = f"source_size DIV {block_words}"
    permuted_index = permute_index(
        "turn", n_full_blocks, f"xxhash64({seed}, source, epoch)"
    )
    return (
        counts.selectExpr("*", "explode(sequence(first_slot, end_slot - 1)) AS number")
        .selectExpr("*", "number DIV n_blocks AS epoch", "number % n_blocks AS turn")
        .selectExpr(
            "shard",
            f"xxhash64({seed}, number, stream) AS slot_order",
            "stream",
            "epoch",
            f"explode(array(IF(turn < {n_full_blocks}, {permuted_index}, turn))) AS block",
            f"least({block_words}, least(source_size, quota - epoch * source_size) - turn * {block_words}) AS n_words",
        )
    )
