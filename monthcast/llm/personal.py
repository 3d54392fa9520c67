"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also in forms no fixed rule covers.

Fixed expressions find what is written by the book. These finds are the seeds of a search by context: the words around them are
patterns, such as the two words before a phone number. A pattern is trusted as far as what stands in it is known to be
personal data of one kind, and a string that only looks like such data is trusted as far as the patterns it stands in.
Both scores are worked out in turns over the graph of patterns and strings. Strings that end with a high score are reported too.

Everything is Spark SQL: the expressions run over each text once, all later steps over the strings found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

# The expressions equal these, which match leftmost and longest, but read long runs of one kind of character only once:
# email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, ip [0-9]+(\.[0-9]+){3}, card [0-9]([ -]?[0-9])+, phone \+[0-9][ ().0-9-]+[0-9]
EXPRESSIONS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # What may be one of them in another form: with an at sign, or digits with separators.
    "like": r"(?<![A-Za-z0-9@._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]*+|[0-9][\x20()./0-9-]*[0-9])",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CONTEXT_CHARS = 60
ROUNDS = 3
LEAST_SEEDS = 5
TRUST = 0.8


def _found(text: Column, kind: str) -> Column:
    """All matches of a kind in order: (kind, at, gap, length, value, before, after), gap being the characters since the last match."""
    expression = EXPRESSIONS[kind]
    between = F.split(text, expression, -1)
    # Zipped first, as a function over an array would split the text again for each match.
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(expression), F.lit(0)).alias("value"), between.alias("gap"), F.slice(between, 2, 2**31 - 1).alias("next")
    )

    def match(m, at):
        return F.struct(
            F.lit(kind).alias("kind"), at.alias("at"), F.char_length(m["gap"]).alias("gap"), F.char_length(m["value"]).alias("length"),
            m["value"].alias("value"), F.substring(m["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(m["next"], 1, CONTEXT_CHARS).alias("after"),
        )

    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9@]")
    return F.when(possible, F.filter(F.transform(zipped, match), lambda m: m["value"].isNotNull())).otherwise(F.array().cast(MATCHES))


MATCHES = "array<struct<kind:string,at:int,gap:int,length:int,value:string,before:string,after:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a number of at most 19 digits is right."""
    padded, total = F.lpad(number, 19, "0"), F.lit(0)
    for place in range(1, 20):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (digit if place % 2 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    number = digits(value)
    size = F.length(number)
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"))
        .when(kind == "card", F.when(size.between(14, 19), passes_luhn(number)).otherwise(False))
        .when(kind == "phone", size.between(10, 15))
        .otherwise(kind == "email")
    )


def _looks_like(value: Column) -> Column:
    """The kinds whose data a string outside the fixed expressions may be."""
    size = F.length(digits(value))
    return F.array_compact(F.array(
        F.when(value.contains("@"), F.lit("email")), F.when(value.rlike(r"^[0-9]+(\.[0-9]+){3,}$"), F.lit("ip")),
        F.when(~value.contains("@") & size.between(12, 19), F.lit("card")), F.when(~value.contains("@") & size.between(7, 15), F.lit("phone")),
    ))


def _patterns() -> Column:
    """The contexts of a match: the two words before it, and the words on both sides."""
    before, after = F.lower("before"), F.lower("after")
    two = F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)
    one, following = F.regexp_extract(before, r"(?:^|\s)(\S+)\s*$", 1), F.regexp_extract(after, r"^\s*(\S+)(?:\s|$)", 1)
    return F.array_compact(F.array(F.when(two != "", F.concat(two, F.lit(" _"))), F.when((one != "") & (following != ""), F.concat(one, F.lit(" _ "), following))))


def trusted_strings(seeds: DataFrame, candidates: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, trust: float = TRUST) -> DataFrame:
    """(kind, value) of the candidates that stand where seeds of one kind stand.

    Both tables have kind, value, before and after. A pattern's score for a kind is the sum of the scores of the different
    strings in it, over their number plus one; it needs ``least_seeds`` different seeds. Seeds of other kinds count as
    strings with score 0. A candidate's score is 1 less the product of what its patterns leave open.
    """
    edge = [F.explode(_patterns()).alias("pattern"), "kind", "value"]
    seeds, candidates = seeds.select(*edge).distinct(), candidates.select(*edge).distinct()
    seeded = seeds.groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= least_seeds)
    inside = seeds.select("pattern", "value").union(candidates.select("pattern", "value")).distinct().groupBy("pattern").agg(F.count("*").alias("strings"))
    patterns = stored(seeded.join(inside.hint("merge"), "pattern"))
    edges = stored(candidates.join(patterns.select("pattern", "kind").hint("merge"), ["pattern", "kind"]))
    scores = None
    for _ in range(rounds):
        scored = patterns
        if scores is None:
            scored = scored.withColumn("more", F.lit(0.0))
        else:
            gained = edges.join(scores.hint("merge"), ["kind", "value"]).groupBy("pattern", "kind").agg(F.sum("score").alias("more"))
            scored = scored.join(gained.hint("merge"), ["pattern", "kind"], "left").fillna(0.0, ["more"])
        scored = scored.select("pattern", "kind", ((F.col("seeds") + F.col("more")) / (F.col("strings") + 1)).alias("trust"))
        left_open = F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))
        scores = stored(edges.join(scored.hint("merge"), ["pattern", "kind"]).groupBy("kind", "value").agg((1 - left_open).alias("score")))
    return scores.where(F.col("score") >= trust).select("kind", "value")


def _written(spans: Column) -> Column:
    """kind:start:end of all spans by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text (doc_id, text): counts by kind, and where it stands.

    n_email, n_ip, n_card and n_phone count what the fixed expressions find; base_sha256 is the hash of those spans in writing.
    ``spans`` has these and the ones found by context, each as kind:start:end with character positions, the end excluded. Null
    texts count as empty. Every row is a text of its own, also where ids are null or repeat.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*[_found(text, k) for k in EXPRESSIONS]).alias("found"))
    rows = stored(found.withColumn("row", F.monotonically_increasing_id()))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    matches = rows.where(F.size("found") > 0).select("row", F.explode("found").alias("m")).select("row", "m.*")
    matches = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn("start", F.col("end") - F.col("length"))
    is_base = F.col("kind") != "like"
    matches = matches.where(~is_base | _valid(F.col("kind"), F.col("value")))
    # A string that touches a base span belongs to it.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    covered = (F.coalesce(F.max(F.when(is_base, F.col("end"))).over(earlier), F.lit(-1)) > F.col("start")) | (
        F.coalesce(F.min(F.when(is_base, F.col("start"))).over(later), F.col("end")) < F.col("end")
    )
    matches = stored(matches.withColumn("covered", covered).where(is_base | ~F.col("covered")).drop("covered", "at", "gap", "length"))
    base = matches.where(is_base)
    others = matches.where(~is_base).drop("kind").withColumn("kind", F.explode(_looks_like(F.col("value"))))
    more = others.join(trusted_strings(base, others).hint("merge"), ["kind", "value"])

    span = ["row", "kind", "start", "end"]
    spans = base.select(*span, F.lit(True).alias("base")).union(more.select(*span, F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", order.alias("order"), "end", "kind")
    by_row = spans.groupBy("row").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        _written(F.collect_list(F.when(F.col("base"), entry))).alias("of_base"), _written(F.collect_list(entry)).alias("spans"),
    )
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS]
    return rows.select("row", "doc_id").join(by_row.hint("merge"), "row", "left").select(
        "doc_id", *counts, F.sha2(F.coalesce("of_base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans")
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
