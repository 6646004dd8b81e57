"""Personal data in texts: known forms, and identifiers learnt from their context.

E-mail and IP addresses, payment cards and phone numbers are found by form and
checked (parts of an address, digits, Luhn sum). They are the seeds of a search
for identifiers without a known form: the two words before a seed are a
lexical pattern, and other number-like values after the same words may be
identifiers too. Patterns and values make a graph that Spark scores until it
settles: a pattern is as good as its values on average, a value nearly as good
as its best pattern. So identifiers found after one pattern lead to others that
hold no known form, while each step, and each value that nothing else speaks
for, weakens the case: ``s`` seeds carry at most ``5 s - 10`` such values.
Values of high-confidence patterns are reported as ``id``.

Everything runs as DataFrame expressions and joins. Spans are in code points,
the end exclusive. Null and empty texts have none. Rows may repeat: a found
value belongs to an id together with its text. Long texts are searched in
blocks cut where no form can go on, so the work grows with the length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

_NAME = "A-Za-z0-9._%+-"
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Where a run of such characters begins, or the last match ended in it: no later start can match if this one fails.
_AT_RUN = r"(?:(?<![{0}])|\G)[{0}]++"
FORMS = {
    "email": _AT_RUN.format(_NAME) + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _AT_RUN.format("0-9") + r"(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Values that may be identifiers: letters and digits, hyphens between them, three digits or more; no part of an address or an amount.
CANDIDATE = (r"(?<![A-Za-z0-9.,_@+-])(?=(?:[A-Za-z-]*+[0-9]){3})[A-Za-z0-9](?:-?[A-Za-z0-9]){4,}+"
             r"(?![.,]?[0-9]|[A-Za-z0-9._%+-]*+@)")
#: About two thousand characters, up to a word that no number before it can go on with.
BLOCK = r"(?s).{1,2000}(?:\z|.*?(?<=\s)(?=[^\x20().0-9-])|.*\z)"
NEEDS = {"email": "@", "phone": "+", "ip": "."}  # a text without this has no such data

CONFIDENCE = 0.8
DAMPING = 0.95   # how good a value is, against its best pattern
SETTLED = 0.001  # scoring ends when no pattern gains more than this
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"


def _blocks(text: Column) -> Column:
    """A text in blocks: where each starts and ends, the two words before it, and its text."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,before:string,text:string>>")
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.lit("").alias("text"), none.alias("blocks"))

    def add(done: Column, piece: Column) -> Column:
        before = F.when(done["at"] == 0, "").otherwise(
            F.regexp_extract(F.concat(done["before"], done["text"]), r"(?<!\S)(?:\S++\s++)?\S++\s*+\z", 0))
        end = done["at"] + F.length(piece)
        block = F.struct(done["at"].alias("start"), end.alias("end"), before.alias("before"), piece.alias("text"))
        return F.struct(end.alias("at"), before.alias("before"), piece.alias("text"), F.concat(done["blocks"], F.array(block)).alias("blocks"))

    return F.aggregate(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(BLOCK), F.lit(0)), first, add, lambda done: done["blocks"])


def _spans(block: Column, kind: str, form: str) -> Column:
    """All matches of a form in a block with their places, from the lengths of what lies between."""
    text, none = block["text"], F.array().cast(f"array<{SPAN}>")
    # Carried along, since an expression named inside a lambda is worked out anew for every match.
    between = F.split(text, form, -1).alias("between")
    first = F.struct(F.lit(0).alias("i"), block["start"].alias("at"), between, none.alias("found"))

    def add(done: Column, value: Column) -> Column:
        at = done["at"] + F.length(F.get(done["between"], done["i"]))
        end = at + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), at.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct((done["i"] + 1).alias("i"), end.alias("at"), done["between"].alias("between"),
                        F.concat(done["found"], F.array(span)).alias("found"))

    found = F.aggregate(F.regexp_extract_all(text, F.lit(form), F.lit(0)), first, add, lambda done: done["found"])
    here = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(here, found).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second from the right doubled, sum to a multiple of ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"\A{_IP_PART}(?:\.{_IP_PART}){{3}}\z"))
            .when(span["kind"] == "card", F.length(digits).between(16, 19) & _luhn(digits))
            .when(span["kind"] == "phone", F.length(digits).between(8, 15)).otherwise(True))


def known_forms(blocks: Column) -> Column:
    """The spans of all known forms, by kind, then start."""
    def of_kind(kind: str) -> Column:
        return F.flatten(F.transform(blocks, lambda block: F.filter(_spans(block, kind, FORMS[kind]), _valid)))

    return F.concat(*map(of_kind, FORMS))


def _uses(blocks: Column) -> Column:
    """Known forms (seeds) and possible identifiers, each with the two words before it (empty if there are fewer)."""
    def in_block(block: Column) -> Column:
        def use(span: Column, seed: bool) -> Column:
            text = F.concat(block["before"], F.substring(block["text"], F.lit(1), (span["start"] - block["start"]).cast("int")))
            words = F.lower(F.regexp_extract(text, r"(?<!\S)(\S++\s++\S++)\s++\z", 1))
            return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
                            words.alias("pattern"), F.lit(seed).alias("seed"))

        known = (F.filter(_spans(block, kind, form), _valid) for kind, form in FORMS.items())
        return F.concat(F.transform(F.concat(*known), lambda s: use(s, True)),
                        F.transform(_spans(block, "id", CANDIDATE), lambda s: use(s, False)))

    return F.flatten(F.transform(blocks, in_block))


def score_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, trust) for pairs of pattern and value, ``seed`` where the value has a known form.

    A value that only one pattern leads to takes its score from that pattern,
    which is solved for at once; only values that patterns share pass trust on.
    """
    values = edges.groupBy("value").agg(F.max("seed").alias("known"), F.count("*").alias("patterns"))
    marked = edges.select("pattern", "value").join(values, "value").checkpoint()
    shared = marked.where("not known and patterns > 1").select("pattern", "value")
    counts = marked.groupBy("pattern").agg(
        F.count_if("known").alias("seeds"),
        (F.count("*") + 0.5 - DAMPING * F.count_if(~F.col("known") & (F.col("patterns") == 1))).alias("weight"))
    scores = counts.withColumn("trust", F.col("seeds") / F.col("weight")).checkpoint()
    gain = 1.0
    while gain > SETTLED:
        best = shared.join(scores.select("pattern", "trust"), "pattern").groupBy("value").agg((DAMPING * F.max("trust")).alias("score"))
        passed = shared.join(best, "value").groupBy("pattern").agg(F.sum("score").alias("passed"))
        new = (F.col("seeds") + F.coalesce("passed", F.lit(0.0))) / F.col("weight")
        scores = scores.join(passed, "pattern", "left").select(
            "pattern", "seeds", "weight", new.alias("trust"), (new - F.col("trust")).alias("gain")).checkpoint()
        gain = scores.agg(F.max("gain")).first()[0] or 0.0
    return scores.select("pattern", "trust")


def discover(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, extra): identifiers that the context gives away, for texts that hold any."""
    folder = scratch_path(docs.sparkSession, "personal-data")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _blocks(F.col("text")).alias("blocks"))
    found.select("doc_id", "text_key", F.inline(_uses(F.col("blocks")))).where("pattern != ''").write.parquet(f"{folder}/uses")
    uses = docs.sparkSession.read.parquet(f"{folder}/uses")

    edges = uses.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint()
    sure = score_patterns(edges).where(F.col("trust") >= CONFIDENCE).select("pattern")
    named = edges.where("not seed").join(sure, "pattern").select("pattern", "value")
    new = uses.where("not seed").join(named, ["pattern", "value"], "left_semi")
    span = F.struct(F.lit("id").alias("kind"), "start", "end", "value")
    new.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("extra")).write.parquet(f"{folder}/extra")
    return docs.sparkSession.read.parquet(f"{folder}/extra")


def _with_spans(docs: DataFrame) -> DataFrame:
    """The documents in blocks with ``base`` and ``extra`` spans, their columns in a struct so that no name can clash."""
    extra = discover(docs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")) \
        .withColumn("blocks", _blocks(F.col("row.text"))).withColumn("base", known_forms(F.col("blocks")))
    same = rows["row.doc_id"].eqNullSafe(extra["doc_id"]) & (F.xxhash64("row.text") == extra["text_key"])
    return rows.join(extra, same, "left").select(
        "row", "blocks", "base", F.coalesce("extra", F.array().cast(f"array<{SPAN}>")).alias("extra"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``base`` spans of known forms, and ``extra`` spans found by context."""
    return _with_spans(docs.select("doc_id", "text")).select("row.doc_id", "base", "extra")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, and n_chars as it then is."""
    found = F.transform(F.concat("base", "extra"), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    rows, spans = _with_spans(docs).withColumn("spans", F.sort_array(found)), F.col("spans")

    def mask(block: Column) -> Column:
        first = F.struct(block["start"].alias("at"), F.array().cast("array<string>").alias("parts"))

        def text(start: Column, end: Column) -> Column:
            return F.substring(block["text"], (start - block["start"] + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

        def replace(done: Column, span: Column) -> Column:
            new = F.concat(done["parts"], F.array(text(done["at"], span["start"]), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                            F.when(span["end"] > done["at"], new).otherwise(done["parts"]).alias("parts"))

        here = F.filter(spans, lambda s: (s["start"] >= block["start"]) & (s["start"] < block["end"]))
        return F.aggregate(here, first, replace, lambda done: F.concat(F.array_join(done["parts"], ""), text(done["at"], block["end"])))

    masked = F.array_join(F.transform("blocks", mask), "")
    changed = F.when(F.size(spans) > 0, masked).otherwise(F.col("row.text"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": changed}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.size(spans) > 0, F.length(changed)).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(value.alias(name) for name, value in columns.items()))
