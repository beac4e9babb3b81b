"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis); taking a source's documents in key order is then a
weighted sample.  A source whose target exceeds its size is first taken whole as
often as it fits, and the rest of the target is filled in key order.

Only one slice of keys per source, the one in which the budget runs out, is
ever sorted; all else are sums.  So a source may hold most of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.text import keep

QUALITY_LEVELS = (0.25, 0.5, 0.75, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters among the characters, a cheap quality weight (0 for no text)."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def sampling_rows(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int,
                  *carried: Column) -> DataFrame:
    """id, source, size, quality level and sampling place of each document, and the ``carried`` columns.

    Places order a source's documents: by key, then id, then a hash of the text.
    """
    text = F.col(text_col)
    level = F.least(F.greatest(F.ceil(letter_share(text) * 4), F.lit(1)), F.lit(4)).cast("int")
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(text).alias("size"), level.alias("level"), chance.alias("chance"),
                        F.xxhash64(text).alias("tie"), F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
            .select("id", "source", "size", "level",
                    F.struct((-F.ln("chance") / (F.col("level") / 4)).alias("key"), "id", "tie").alias("place"),
                    "carried.*").drop("_"))


def key_slice() -> Column:
    """The slice of its source that a document's key falls in.

    The mix of quality levels gives the distribution of a source's keys, so each
    of the ``slices`` holds about equally many documents.
    """
    below = sum(F.col(f"share{i}") * (1 - F.exp(-q * F.col("place.key"))) for i, q in enumerate(QUALITY_LEVELS))
    return F.least(F.floor(below * F.col("slices")), F.col("slices") - 1)


def source_targets(sources: DataFrame, weights: tuple[float, ...], cap: float) -> DataFrame:
    """Add ``target`` to a table with one row (``source``, ``source_size``) per source.

    Sources in code-point order, null last, take the weights in turn.  The shares
    add up to the size of all sources.  No target exceeds ``cap`` times its
    source; the excess goes to the others by weight: they get ``level * weight``
    with the one level at which the targets add up.
    """
    in_turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    rated = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), in_turn + 1))
             .withColumn("most", F.col("source_size") * F.lit(float(cap)))
             .withColumn("full_at", F.col("most") / F.col("weight")))
    order = Window.orderBy("full_at", "source")
    level = ((F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    steps = rated.withColumn("level", level).withColumn("step", F.row_number().over(order))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("step", "level"))).over(Window.partitionBy())
    return (steps.withColumn("level", first["level"])
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .drop("weight", "most", "full_at", "step", "level"))


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3,
             slice_rows: int = 10_000) -> DataFrame:
    """One row per source: its size, target, whole epochs and the last sampled place.

    Documents are sampled in key order while they fit the budget.  The words that
    then lack are filled with the one later document of the slice that fits best.
    """
    shares = [F.avg((F.col("level") == i + 1).cast("double")).alias(f"share{i}") for i in range(4)]
    sources = keep(source_targets(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / slice_rows).alias("slices"), *shares),
        weights, cap)
        .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-sources")

    same_source = rows["source"].eqNullSafe(sources["source"])
    sliced = (rows.join(sources, same_source).drop(rows["source"])
              .withColumn("slice", key_slice()))
    ends = Window.partitionBy("source").orderBy("slice")
    last = (sliced.groupBy("source", "slice", "budget").agg(F.sum("size").alias("words"))
            .withColumn("end", F.sum("words").over(ends))
            .filter(F.col("end") > F.col("budget"))
            .groupBy("source").agg(F.min(F.struct("slice", (F.col("end") - F.col("words")).alias("before"))).alias("cut"))
            .select(F.col("source").alias("cut_source"), "cut.slice", "cut.before"))
    inside = sliced.join(last, sliced["source"].eqNullSafe(last["cut_source"]) & (sliced["slice"] == last["slice"]))
    end = F.col("before") + F.sum("size").over(Window.partitionBy("cut_source").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0))
    ordered = inside.select("cut_source", "place", "size", "before", "budget", sliced["slice"].alias("cut_slice"),
                            end.alias("end")).withColumn("fits", F.col("end") <= F.col("budget"))
    gap = F.col("budget") - F.coalesce(F.max(F.when(F.col("fits"), F.col("end"))).over(
        Window.partitionBy("cut_source")), F.col("before"))
    misfit = F.abs(F.col("size") - F.col("gap"))
    cuts = (ordered.withColumn("gap", gap).groupBy("cut_source", "cut_slice")
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("cut_place"),
                 F.min(F.when(~F.col("fits") & (misfit < F.col("gap")), F.struct(misfit.alias("misfit"), "place")))
                 .alias("extra"))
            .withColumn("extra", F.col("extra.place")))
    return keep(sources.join(cuts, sources["source"].eqNullSafe(cuts["cut_source"]), "left").drop("cut_source"),
                "mix-plan")


def apply_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to sampling rows how many ``copies`` of each document the mix takes."""
    at = key_slice()
    sampled = (at < F.col("cut_slice")) | ((at == F.col("cut_slice")) & (F.col("place") <= F.col("cut_place")))
    sampled = F.coalesce(sampled, F.lit(False)) | F.coalesce(F.col("place") == F.col("extra"), F.lit(False))
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    return joined.withColumn("copies", F.col("epochs") + sampled.cast("long"))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
              weights: tuple[float, ...] = (5, 2, 1), cap: float = 3, seed: int = 17) -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, ``target`` and ``taken`` words.

    Documents without words take part and contribute nothing.  Reruns agree, as
    the keys depend on the ids and the seed alone.  Rows that repeat an id share
    its key.  An empty table gives an empty result.
    """
    rows = keep(sampling_rows(docs, id_col, source_col, text_col, seed), "mix-rows")
    return apply_plan(rows, plan_mix(rows, weights, cap)).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  weights: tuple[float, ...] = (5, 2, 1), cap: float = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: a row for each time the mix takes a document, numbered by ``mix_copy`` from 1."""
    plan = plan_mix(keep(sampling_rows(docs, id_col, source_col, text_col, seed), "mix-rows"), weights, cap)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = apply_plan(sampling_rows(docs, id_col, source_col, text_col, seed, whole), plan)
    return (rows.filter("copies > 0")
            .select("doc.*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("mix_copy")))
