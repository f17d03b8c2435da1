"""Finds personal data: fixed forms first, then what stands where they stand.

E-mail addresses, IP addresses, card and phone numbers of the usual forms are the seeds.
The one to three words before or after a string are its contexts ("mail:", "my number is").
A context is trusted when most of its uses stand beside identifiers of a kind. Strings in no
usual form beside a trusted context are reported as its kind of data; their other contexts
can then become trusted in turn, until no more strings are found.

Everything runs as Spark SQL expressions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.common import WORD, written

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
_SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
_NAME = "[A-Za-z0-9._%+-]"
# Possessive repeats match the same strings here and never go back over a long text.
_FORMS = {
    "email": (rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: What could be an identifier in an unusual form: groups of digits joined by single spaces or hyphens, or a word.
_LOOSE = (r"(?<![^\x20\x09-\x0D])(?:[+(]?[0-9]++\)?+(?:[\x20-][0-9]++(?![^\x20\x09-\x0D.,;:!?)-]))++"
          r"|[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*)")
#: Characters beside a string in which its contexts are looked for.
_NEAR = 200


def located(text: Column, pattern: str, gate: str) -> Column:
    """All matches, leftmost first, as structs of start, end (code points), value and up to three words before and after.

    ``gate`` is a cheaper pattern found in every text that has a match.
    """
    between = F.split(text, pattern, -1)
    pairs = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, i: F.struct(
        value.alias("value"), F.element_at(between, i + 1).alias("gap"), F.element_at(between, i + 2).alias("next")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def words(part: Column) -> Column:
        return F.regexp_extract_all(F.lower(part), F.lit(WORD), F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        before = words(F.right(pair["gap"], F.lit(_NEAR)))
        # What touches the string, such as a comma, is not a word after it.
        after = words(F.regexp_replace(F.left(pair["next"], F.lit(_NEAR)), f"^{WORD}", ""))
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.array_join(F.reverse(F.slice(F.reverse(before), 1, 3)), " ").alias("before"),
                        F.array_join(F.slice(after, 1, 3), " ").alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    found = F.aggregate(pairs, start, add, lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(gate)), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _valid(kind: str, value: Column) -> Column:
    """Whether a match is of its kind: address parts up to 255, a card's check digit, a phone's length."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(
            F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        def double(i: Column) -> Column:
            digit = F.substring(digits, size - i, F.lit(1)).cast("int") * (1 + i % 2)
            return digit - F.when(digit > 9, 9).otherwise(0)
        total = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda s, i: s + double(i))
        return F.when(size.between(14, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def usual_forms(text: Column) -> Column:
    """Spans of all kinds in a text: array of struct(start, rank, end, value, before, after), rank by kind."""
    def of_kind(rank: int, kind: str) -> Column:
        fit = F.filter(located(text, *_FORMS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(fit, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value"),
            s["before"].alias("before"), s["after"].alias("after")))

    return F.array_sort(F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(KINDS))))


def _contexts(before: Column, after: Column) -> Column:
    """(after, gram) of the one to three words on either side; a gram is a hash of its words."""
    def grams(side: bool, words: Column) -> list[Column]:
        at = (lambda i, n: F.get(words, F.lit(i))) if side else (lambda i, n: F.get(words, F.size(words) - n + i))
        return [F.struct(F.lit(side).alias("after"), F.when((F.size(words) >= n) & (F.get(words, F.lit(0)) != ""), F.xxhash64(
            *(at(i, n) for i in range(n)))).alias("gram")) for n in (1, 2, 3)]

    return F.filter(F.array(*grams(False, F.split(before, " ")), *grams(True, F.split(after, " "))), lambda c: c["gram"].isNotNull())


def _uses(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, uses) of the asked grams over all texts."""
    words = texts.select(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("w"))
    near = words.select(F.inline(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"), F.slice("w", 3, F.size("w")).alias("c"))))
    near = near.toDF("a", "b", "c")
    grams = near.select(F.explode(F.array(F.xxhash64("a"), F.when(F.col("b").isNotNull(), F.xxhash64("a", "b")),
                                          F.when(F.col("c").isNotNull(), F.xxhash64("a", "b", "c")))).alias("gram"))
    return grams.join(asked, "gram").groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))


def discovered(strings: DataFrame, texts: DataFrame, trust: float = 0.5, support: int = 3) -> DataFrame:
    """(place, rank) of the strings in no usual form that stand beside a trusted context.

    ``strings`` has (place, value, rank, before, after); rank is null unless the form is usual,
    and equal rows have one place. A context is trusted if identifiers of a kind make up
    ``trust`` of its uses, with ``support`` different ones. A string counts in full where its
    form is usual and by the score of the trusted context where it stands beside one. Elsewhere
    it counts by the mean over its places in other contexts. A context is scored before it is trusted
    and never again, so its score cannot raise itself.
    """
    context = ["after", "gram"]
    places = written(strings.groupBy("place", "value", "rank", "before", "after").agg(F.count(F.lit(1)).alias("n")), "places")
    edges = places.select("place", "value", "n", F.explode(_contexts(F.col("before"), F.col("after"))).alias("c")).select("place", "value", "n", "c.*")
    sums = edges.groupBy(*context, "value").agg(F.sum("n").alias("n")).groupBy(*context).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
    able = written(sums.where(F.col("values") >= support).drop("values"), "contexts")
    uses = written(_uses(texts, able.select("gram").distinct()), "uses")
    # Other contexts cannot be trusted, whatever the strings beside them are.
    able = able.join(uses, "gram").where(F.col("n") >= trust * F.col("uses")).select(*context, "uses")
    edges = written(edges.join(able, context), "edges")
    totals = places.groupBy("value").agg(F.sum("n").alias("all"))
    beside = written(edges.groupBy(*context, "uses", "value").agg(F.sum("n").alias("n")).join(totals, "value"), "beside")
    marks = written(places.where("rank is not null").select("place", "value", "n", "rank", F.lit(1.0).alias("score")), "marks")
    trusted = written(able.select(*context).limit(0), "trusted")
    while True:
        by_value = marks.groupBy("value", "rank").agg(F.sum(F.col("n") * F.col("score")).alias("sure"))
        here = edges.select("place", *context).join(marks, "place").groupBy(*context, "value", "rank").agg(
            F.sum(F.col("n") * F.col("score")).alias("sure_here"), F.sum("n").alias("marked"))
        both = beside.join(by_value, "value").join(here, [*context, "value", "rank"], "left").fillna(0, ["sure_here", "marked"])
        elsewhere = F.when(F.col("all") > F.col("n"), (F.col("sure") - F.col("sure_here")) / (F.col("all") - F.col("n"))).otherwise(0.0)
        both = both.withColumn("gain", F.col("sure_here") + (F.col("n") - F.col("marked")) * elsewhere)
        scores = both.groupBy(*context, "uses", "rank").agg(
            F.sum("gain").alias("gain"), F.count_if(F.col("gain") >= trust * F.col("n")).alias("values"))
        scores = scores.withColumn("score", F.least(F.lit(1.0), F.col("gain") / F.col("uses"))).where(
            (F.col("score") >= trust) & (F.col("values") >= support)).join(trusted, context, "left_anti")
        best = F.max(F.struct("score", (-F.col("rank")).alias("rank"))).alias("best")
        fresh = written(scores.groupBy(*context).agg(best), "fresh")
        found = edges.join(fresh, context).join(marks, "place", "left_anti").groupBy("place", "value").agg(
            F.first("n").alias("n"), F.max("best").alias("best"))
        found = written(found.select("place", "value", "n", (-F.col("best.rank")).alias("rank"), F.col("best.score").alias("score")), "found")
        if found.isEmpty():
            return marks.join(places.where("rank is null").select("place"), "place", "left_semi").select("place", "rank")
        marks, trusted = written(marks.unionByName(found), "marks"), written(trusted.unionByName(fresh.select(*context)), "trusted")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, base (spans in the usual forms) and found (those and discovered ones).

    Spans are structs of start, rank (of the kind in ``KINDS``) and end, in this order;
    positions count code points, the end is exclusive. Null and empty texts have none.
    Rows alike in key and text get the same spans. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("tag"), body.alias("text"))
    spans = written(texts.select("key", "tag", usual_forms(F.col("text")).alias("base"),
                                 located(F.col("text"), _LOOSE, "[0-9@]").alias("loose")), "spans")
    apart = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    place = F.xxhash64("value", F.coalesce("rank", F.lit(-1)), "before", F.lit(0), "after")
    loose = spans.select("key", "tag", F.explode(apart).alias("s")).select("key", "tag", "s.*", F.lit(None).cast("int").alias("rank"))
    loose = loose.withColumn("place", place)
    seeds = spans.select(F.explode("base").alias("s")).select("s.*").withColumn("place", place)
    strings = seeds.select("place", "value", "rank", "before", "after").unionByName(loose.select("place", "value", "rank", "before", "after"))
    new = loose.drop("rank").distinct().join(discovered(strings, texts), "place").groupBy("key", "tag").agg(
        F.collect_list(F.struct("start", "rank", "end")).alias("new"))
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    new = written(new, "new").toDF("k", "t", "new")
    both = spans.join(new, spans["key"].eqNullSafe(new["k"]) & (spans["tag"] == new["t"]), "left")
    found = F.array_sort(F.concat(base, F.coalesce("new", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return both.select(F.col("key").alias(key), base.alias("base"), found.alias("found"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of personal data in every text of ``documents``."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))
