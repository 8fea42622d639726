"""Mixing sources to target weights, in blocks of a fixed number of words.

Every source's documents are laid end to end and cut into blocks.  Output
shards draw how many of their slots each source fills (a multinomial draw,
stratified so that counts stay within one slot of their expectation), a
source's slots are mapped to its blocks through a pseudorandom permutation,
one for each pass over the source, and the blocks are joined by index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicbeat.llm.totals import running_totals
from civicbeat.sources.storage import stage

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24  # of the permutation; each decides once for every pair of indexes whether to swap them


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """One row per source: ``source_size``, ``weight`` and ``target``, the words the mix should take from it.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by weight.  A target stops at ``cap`` times its source's
    size, and what is left over is shared again among the others.  With
    sources sorted by size over weight, those that stop come first, so the
    level at which the others share is found in one ordered pass over the
    table of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*(F.lit(float(w)) for w in weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(table, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
             ) / F.sum("weight").over(rest)
    shared = sources.withColumn("__level", level)
    first = F.first(F.when(F.col("__level") * F.col("weight") <= cap * F.col("source_size"), F.col("__level")),
                    ignorenulls=True).over(everything)
    return shared.withColumn(
        "target", F.least(cap * F.col("source_size"), first * F.col("weight")).cast("double")).drop("__level")


def permuted(index: Column, n: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1 for each value of ``keys``, by the swap-or-not construction."""
    def swap(x: Column, round_: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit("key"), round_, *keys), n) - x + n, n)
        coin = F.xxhash64(F.lit("coin"), round_, F.greatest(x, other), *keys).bitwiseAND(F.lit(1))
        return F.when(coin == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("bigint"), swap)


def mixed_pieces(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3, block_words: int = 128,
                 shards: int = 1000, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The sized documents with their sources' targets, and the pieces of documents that the mix takes.

    Pieces have the output ``shard``, the source's running ``draw``, the
    ``row_id`` of the document, its ``first_word`` (from 0) and ``n_words``.
    No block is drawn more than ``cap`` (rounded down) times.  Null and blank
    texts have size 0 and are never drawn; documents without a source form a
    source of their own.  The same input gives the same mix.  ``shards`` is
    an upper bound; each has 4,096 slots at least while there are enough.
    """
    sized = stage(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sized")
    laid = running_totals(sized, [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id"), "doc_id",
                                  "text_hash"], "size", "laid_out")
    starts = laid.groupBy("source").agg(F.min("before").alias("__start"))
    blocks = F.ceil(F.col("source_size") / block_words)
    targets = stage(
        source_targets(sized, weights, cap)
        .join(starts.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
        .withColumn("blocks", blocks)
        .withColumn("__draws", F.when(F.col("source_size") > 0, blocks * F.col("target") / F.col("source_size"))
                    .otherwise(0.0)), "targets")

    # Slots of each shard, and the range of them that each source's share covers.
    slots = int(targets.agg(F.round(F.sum("__draws"))).first()[0] or 0)
    shards = max(1, min(shards, slots // 4096))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.col("__draws") / F.sum("__draws").over(by_name.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    upper = F.round(F.sum(share).over(by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)), 12)
    ranges = targets.where("blocks > 0").withColumn("__to", upper).withColumn(
        "__from", F.coalesce(F.lag("__to").over(by_name), F.lit(0.0)))
    in_shard = F.expr(f"{slots}L * (shard + 1) div {shards} - {slots}L * shard div {shards}")

    def drawn_below(bound: str) -> Column:
        """Slots drawn below this share: one draw in each slot's own stratum."""
        place = F.col(bound) * in_shard
        coin = F.pmod(F.xxhash64(F.lit(seed), "shard", F.floor(place)), F.lit(1 << 30)) / float(1 << 30)
        return F.floor(place) + F.when(coin < place - F.floor(place), 1).otherwise(0)

    counts = (
        ranges.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("__n", drawn_below("__to") - drawn_below("__from"))
    )
    so_far = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = (
        counts.withColumn("__last", F.sum("__n").over(so_far)).where("__n > 0")
        .repartition(tasks, "shard", "source")  # a few small rows until they are exploded
        .withColumn("draw", F.explode(F.sequence(F.col("__last") - F.col("__n"), F.col("__last") - 1)))
        .where(F.col("draw") < int(cap) * F.col("blocks"))
        .select("source", "shard", "draw", permuted(
            F.expr("draw % blocks"), F.col("blocks"), F.lit(seed), F.col("source"), F.expr("draw div blocks")
        ).alias("block"))
    )

    known = laid.join(F.broadcast(targets), laid["source"].eqNullSafe(targets["source"])).select(
        laid["*"], "source_size", "target", (F.col("before") - F.col("__start")).alias("__at"))
    begin = F.greatest(F.col("block") * block_words, F.col("__at"))
    end = F.least((F.col("block") + 1) * block_words, F.col("__at") + F.col("size"))
    cut = known.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.expr(f"__at div {block_words}"), F.expr(f"(__at + size - 1) div {block_words}")))).select(
        F.col("source").alias("__s"), F.col("block").alias("__b"), "row_id",
        (begin - F.col("__at")).alias("first_word"), (end - begin).alias("n_words"))
    pieces = draws.hint("merge").join(cut, (F.col("block") == F.col("__b")) & F.col("source").eqNullSafe(F.col("__s"))).select(
        "shard", "draw", "row_id", "first_word", "n_words")
    return known.drop("__at", "before"), pieces


def mixed_sizes(documents: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and ``taken``, the words of it in the mix."""
    known, pieces = mixed_pieces(documents, **options)
    taken = pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return known.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents: for every pass over a source, what it takes of each document.

    A document taken whole keeps its text as it is; of one taken in part the
    taken words come in their order, joined by spaces.  Rows that repeat
    another's id and text get what the first of them gets.  Columns other
    than ``text`` and ``n_chars`` are kept.
    """
    known, pieces = mixed_pieces(documents, **options)
    passes = (
        pieces.join(known.select("row_id", "doc_id", "text_hash", "size"), "row_id")
        .groupBy("row_id", "doc_id", "text_hash", "size", F.col("first_word"), "n_words")
        .agg(F.count(F.lit(1)).alias("__times"))
        .withColumn("__pass", F.explode(F.sequence(F.lit(1), F.col("__times").cast("int"))))
        .groupBy("row_id", "doc_id", "text_hash", "size", "__pass")
        .agg(F.sum("n_words").alias("__words"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("p"))
        .select("row_id", "doc_id", "text_hash", F.struct(
            (F.col("__words") == F.col("size")).alias("whole"),
            F.when(F.col("__words") < F.col("size"), F.col("p")).alias("p")).alias("__part"))
        .groupBy("row_id", "doc_id", "text_hash").agg(F.collect_list("__part").alias("__parts"))
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.min_by("__parts", "row_id").alias("__parts"))
    )
    # The words are split once per document, in an array of one element.
    texts = F.flatten(F.transform(
        F.array(F.split(F.regexp_replace("text", f"^{WHITE}", ""), WHITE)),
        lambda words: F.transform("__parts", lambda part: F.when(part["whole"], F.col("text")).otherwise(
            F.array_join(F.flatten(F.transform(
                part["p"], lambda x: F.slice(words, (x["first_word"] + 1).cast("int"), x["n_words"].cast("int")))), " ")))))
    kept = documents.join(passes.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.xxhash64("text") == F.col("__hash")))
    out = kept.withColumn("text", F.explode(texts))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast("bigint"))
    return out.select(*documents.columns)
