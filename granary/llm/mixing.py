"""Mixing sources to target shares of words by entropy balancing.

Of all document rates that give every source its target number of words, entropy
balancing takes those closest to given base rates, by default those that prefer longer
documents: one of 64 words starts at half the rate of a very long one. Its convex dual has one
multiplier per source, and a document's rate is its base rate times the
exponential of its source's multiplier, up to the most copies allowed. Newton
steps find the multipliers from sums that Spark aggregates over all documents.
Rates become whole copies: each document takes the whole part of its rate, and
one more copy when its hash lies below the fraction times a threshold that makes
the source's words come out at the target. What is then missing or left over is
smaller than a document or so; a few single copies are added or removed for it.

Null texts have no words; a null source is a source of its own. Repeated rows are
taken independently of their number; sources without words get no target. Nothing
depends on partitions or their order, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.tables import saved, sent
from granary.operators.ranking import number_within_groups
from granary.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
THRESHOLD_STEPS = 4096
REPAIRS = 3
HALF_RATE_WORDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_rate(size: Column) -> Column:
    """Base rate of a document of ``size`` words, equal for all sizes between two powers of two."""
    least = F.pow(F.lit(2.0), F.length(F.bin(size)) - 1)
    return least / (least + HALF_RATE_WORDS)


def share_out(sources: DataFrame, weights: Sequence[float], total_share: float, cap: float, folder: str) -> DataFrame:
    """Targets for rows of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn. They share
    ``total_share`` of all words, none more than ``cap`` times its own; the excess
    goes to the others by weight.
    """
    place = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    weighed = saved(number_within_groups(sources, [], [F.col("source").asc_nulls_last()]).select(
        "source", "source_size", (F.col("source_size") * float(cap)).alias("most"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")).alias("weight")), folder)
    total = total_share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        n, taken, rest = weighed.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not rest:
            return weighed.select("source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))
        capped, level = n, (total - taken) / rest


def _moved(state: Column, classes: Column, target: Column, cap: float) -> Column:
    """``state`` after a Newton step of its multiplier, unchanged once the words meet the ``target``."""

    def add(sums: Column, c: Column) -> Column:
        rate = F.least(c["base"] * F.exp(state["tilt"]), F.lit(float(cap)))
        return F.struct((sums["words"] + c["size"] * rate).alias("words"),
                        (sums["slope"] + F.when(rate < cap, c["size"] * rate).otherwise(0.0)).alias("slope"))

    def step(sums: Column) -> Column:
        tilt, short = state["tilt"], target - sums["words"]
        low, high = F.when(short > 0, tilt).otherwise(state["low"]), F.when(short < 0, tilt).otherwise(state["high"])
        # A step of the cap's making can overshoot; the multiplier then halves the interval that holds it.
        newton = tilt + F.greatest(F.least(short / F.nullif(sums["slope"], F.lit(0.0)), F.lit(2.0)), F.lit(-2.0))
        inside = (low.isNull() | (newton > low)) & (high.isNull() | (newton < high))
        met = (F.abs(short) <= 1e-9 * target) | (sums["slope"] == 0)
        return F.struct(F.when(met, tilt).when(inside, newton).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))

    none = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))
    return F.transform(F.array(F.aggregate(classes, none, add)), step)[0]


def multipliers(classes: DataFrame, targets: DataFrame, cap: float, folder: str, steps: int = 40) -> DataFrame:
    """``targets`` with the multiplier of each source, as ``tilt``.

    ``classes`` holds the words (``size``) of each source and base rate (``base``). A source has few
    classes, so one row holds them and all its steps are taken there, in one job for all sources.
    """
    words = classes.where("size > 0 AND base > 0").select("source", F.struct("base", "size").alias("class"))
    # Both tables are grouped together: that needs no join, and null is a source like others.
    rows = words.unionByName(targets, allowMissingColumns=True).groupBy("source").agg(
        F.max("source_size").alias("source_size"), F.max("target").alias("target"),
        F.array_sort(F.collect_list("class")).alias("classes")).where("target IS NOT NULL")
    total = F.aggregate("classes", F.lit(0.0), lambda t, c: t + c["size"] * c["base"])
    unknown = F.lit(None).cast("double")
    start = F.struct(F.ln(F.col("target") / F.nullif(total, F.lit(0.0))).alias("tilt"), unknown.alias("low"), unknown.alias("high"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(steps - 1)), start, lambda s, _: _moved(s, F.col("classes"), F.col("target"), cap))
    # Rounded, so that the order of a sum never decides over a copy.
    tilt = F.when((F.col("target") > 0) & (F.size("classes") > 0), F.round(end["tilt"], 9))
    return saved(rows.select("source", "source_size", "target", tilt.alias("tilt")), folder)


@dataclass
class Mix:
    """What decides over copies: base rates by size, per source a multiplier and a threshold, and single corrected documents."""

    sources: DataFrame
    repairs: DataFrame
    cap: int
    base: Callable[[Column], Column]

    def copies(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """``docs`` (``doc_id``, ``source`` and others) with ``_copies``, and ``_target`` of their source.

        ``size`` gives a document's words; without it, ``docs`` have a column of that name.
        """
        own = self.sources.select(*[F.col(c).alias(f"_{c}") for c in ("source", "source_size", "target", "tilt", "threshold")])
        rated = docs.join(sent(own), F.col("source").eqNullSafe(F.col("_source")), "left") \
            .withColumn("_rate", _rate(self.base(F.col("size") if size is None else size), self.cap))
        chosen = F.floor("_rate") + F.when(_place(F.col("doc_id"), F.col("_rate")) < F.col("_threshold"), 1).otherwise(0)
        return _repaired(rated.withColumn("_copies", chosen), self.repairs, self.cap).drop("_source", "_tilt", "_threshold", "_rate")


def _repaired(chosen: DataFrame, repairs: DataFrame, cap: int) -> DataFrame:
    """``chosen`` rows with the ``_copies`` of single documents corrected."""
    fix = repairs.groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("change").alias("_change"))
    copies = F.greatest(F.lit(0), F.least(F.lit(cap), F.col("_copies") + F.coalesce("_change", F.lit(0))))
    return chosen.join(sent(fix), F.col("doc_id") == F.col("_doc"), "left").withColumn("_copies", copies.cast("int")).drop("_doc", "_change")


def _rate(base: Column, cap: int) -> Column:
    return F.coalesce(F.least(base * F.exp("_tilt"), F.lit(float(cap))), F.lit(0.0))


def _place(doc_id: Column, rate: Column) -> Column:
    """A document's hash from 0 to 1 over the fraction of its rate; null without a fraction."""
    at = F.shiftrightunsigned(F.xxhash64(doc_id), 11) / F.lit(float(1 << 53))
    part = rate - F.floor(rate)
    return F.when(part > 1e-9, at / part)


def balance(sizes: DataFrame, targets: DataFrame, folder: str, cap: int = MAX_COPIES,
            base: Callable[[Column], Column] = length_rate) -> Mix:
    """Rates and copies that give each source its target number of words.

    ``sizes`` holds ``doc_id``, ``source`` and ``size``; ``base`` turns a size into a base rate, with few distinct values.
    """
    spark = sizes.sparkSession
    classes = sizes.groupBy("source", base(F.col("size")).alias("base")).agg(F.sum("size").alias("size"))
    sources = multipliers(classes, targets, cap, f"{folder}/newton")
    none = spark.createDataFrame([], f"doc_id {sizes.schema['doc_id'].dataType.simpleString()}, change int")

    # Words by source and place: the threshold lies where the words of places before it reach what is missing.
    own = sources.select(*[F.col(c).alias(f"_{c}") for c in sources.columns])
    steps = sizes.join(sent(own), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("_rate", _rate(base(F.col("size")), cap)) \
        .withColumn("_step", F.floor(_place(F.col("doc_id"), F.col("_rate")) * (THRESHOLD_STEPS // 2))) \
        .groupBy("source", F.when(F.col("_step") < THRESHOLD_STEPS, F.col("_step")).alias("step")).agg(
            F.sum("size").alias("words"), F.sum(F.col("size") * F.floor("_rate")).alias("sure"),
            *[F.max(f"_{c}").alias(c) for c in ("source_size", "target", "tilt")])
    by_source = Window.partitionBy("source")
    placed = F.col("step").isNotNull()
    missing = F.col("target") - F.sum("sure").over(by_source)
    off = F.abs(F.sum(F.when(placed, F.col("words"))).over(by_source.orderBy("step")) - missing)
    best = F.min_by("step", F.when(placed & (F.col("off") < F.abs("missing")), F.struct("off", "step")))
    threshold = F.coalesce((best + 1) / (THRESHOLD_STEPS // 2), F.lit(0.0))
    sources = saved(steps.withColumns({"missing": missing, "off": off}).groupBy("source").agg(
        *[F.max(c).alias(c) for c in ("source_size", "target", "tilt")], threshold.alias("threshold")), f"{folder}/thresholds")

    chosen = saved(Mix(sources, none, cap, base).copies(sizes).select("doc_id", "source", "size", "_target", "_copies"), f"{folder}/chosen")
    repairs = none
    for k in range(REPAIRS):
        now = _repaired(chosen, repairs, cap) if k else chosen
        short = now.groupBy("source").agg((F.max("_target") - F.sum(F.col("size") * F.col("_copies"))).alias("short")) \
            .withColumnRenamed("source", "_source")
        left = F.abs(F.abs("short") - F.col("size"))
        can = F.when(F.col("short") > 0, F.col("_copies") < cap).otherwise(F.col("_copies") > 0)
        repair = now.join(sent(saved(short, f"{folder}/short-{k}")), F.col("source").eqNullSafe(F.col("_source"))) \
            .where(can & (left < F.abs("short")) & F.col("doc_id").isNotNull()) \
            .groupBy("source").agg(F.min_by(F.struct("doc_id", F.signum("short").cast("int").alias("change")),
                                            F.struct(left, "doc_id")).alias("best")).select("best.*")
        repairs = repairs.unionByName(saved(repair, f"{folder}/repair-{k}"))
    return Mix(sources, repairs, cap, base)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  cap: int = MAX_COPIES) -> tuple[DataFrame, Mix]:
    """The sizes of all ``docs`` by source, and the mix that gives each source its share."""
    folder = run_folder(docs.sparkSession, "mixing")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), f"{folder}/sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes, balance(sizes, share_out(by_source, weights, total_share, cap, f"{folder}/shares"), folder, cap)


def mixed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    _, mix = mix_documents(docs)
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "source")}
    taken = mix.copies(docs.withColumnsRenamed(names), word_count(F.col(names["text"]))).where("_copies > 0")
    rows = taken.select("doc_id", "source", *names.values(), F.explode(F.sequence(F.lit(1), "_copies")))
    return rows.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's words and target."""
    sizes, mix = mix_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.copies(sizes).select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"), F.col("_copies").alias("copies"))
