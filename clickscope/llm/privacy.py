"""Personal data in texts, found with DataFrame functions only.

Strict patterns find what is certainly an e-mail address, an IP address, a
payment card or a phone number.  Wider generators propose anything that looks
similar, and boosted trees add those whose format and context are personal.
They learn this from made-up values of many formats in contexts of the table,
so they also find what no strict pattern allows, such as local phone numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .personal_examples import made_up_texts
from .store import saved

KINDS = ("email", "ip", "card", "phone")
NAMES = (*KINDS, "secret")
CHUNK = 128  # matches handled at once, so that time grows in step with their number
SPAN = "array<struct<kind:int,start:int,end:int>>"

# Possessive repeats and the looks back keep very long runs of signs from being
# tried again at each of their places; they match the same stretches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A value that a text itself calls secret.
SECRET = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{12,}+"""
WIDE = {
    "email": r"(?:\G|(?<=[\s@]))[^\s@]++@[^\s@]++",
    "ip": r"(?<![0-9A-Fa-f])[0-9A-Fa-f]++(?:[.:][0-9A-Fa-f]++){3,}+",
    "card": r"(?<![0-9])[0-9](?:[ .-]{0,2}[0-9]){11,}+",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,3}[0-9]){6,}+",
}
# Words before a value that name what it is; the last one counts.
NAMED = {
    "phone": r"(?:call|phone|tel|telephone|mobile|cell|fax|ring|dial|whatsapp|sms)",
    "card": r"(?:card|visa|mastercard|amex)",
    "other": r"(?:order|invoice|ref|reference|id|serial|part|isbn|ticket|account|item|token|case|#)",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply a function to a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), function)[0]


def _chunks(items: Column) -> Column:
    def cut(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(CHUNK))
        return F.transform(starts, lambda start: F.slice(items, start + 1, F.lit(CHUNK)))

    return _let(items, cut)


def _earlier(chunks: Column, value: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> Column:
    """For each chunk, the joined values of all earlier ones, from 0 on."""

    def add(state: Column, chunk: Column) -> Column:
        return F.struct(join(state["now"], value(chunk)).alias("now"), F.concat(state["all"], F.array(state["now"])).alias("all"))

    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(chunks, start, add, lambda state: state["all"])


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of a pattern in turn: ``start, end`` (code points, end exclusive), ``value``, and some signs ``before`` and ``after``."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    blank = F.array(F.lit(""))

    def pairs(values: Column, gaps: Column) -> Column:
        # There is one gap more than there are values; the last one ends the text.
        later = F.slice(gaps, F.lit(2), F.size(values))
        return F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"),
                            F.slice(F.concat(blank, values), F.lit(1), F.size(values)).alias("earlier"), later.alias("later"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        before = F.right(F.concat(F.right(pair["earlier"], F.lit(24)), F.right(pair["gap"], F.lit(24))), F.lit(24))
        found = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"), F.left(pair["later"], F.lit(4)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def size(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0), lambda total, pair: total + F.length(pair["gap"]) + F.length(pair["value"]))

    def place(chunk: Column, start: Column) -> Column:
        return F.aggregate(chunk, F.struct(start.alias("at"), none.alias("found")), add)["found"]

    def located(chunks: Column) -> Column:
        return F.flatten(F.zip_with(chunks, _earlier(chunks, size, lambda a, b: a + b), place))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(values, lambda found: F.when(F.size(found) == 0, none).otherwise(_let(_chunks(pairs(found, F.split(text, pattern, -1))), located)))


def _certain(number: int, text: Column) -> Column:
    valid = F.filter(matches(text, PATTERNS[KINDS[number]]), lambda m: _valid(KINDS[number], m["value"]))
    return F.transform(valid, lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _secrets(text: Column) -> Column:
    kind = F.lit(NAMES.index("secret")).alias("kind")
    return F.transform(matches(text, SECRET), lambda m: F.struct(kind, m["start"].alias("start"), m["end"].alias("end"))).cast(SPAN)


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind and start."""
    return F.concat(*[_certain(number, text) for number in range(len(KINDS))]).cast(SPAN)


def _proposed(number: int, text: Column) -> Column:
    found = matches(text, WIDE[KINDS[number]])
    return F.transform(found, lambda m: F.struct(F.lit(number).alias("kind"), *[m[name].alias(name) for name in ("start", "end", "value", "before", "after")]))


def proposals(text: Column) -> Column:
    """Everything the wide generators find, with a few signs of context on either side."""
    return F.concat(*[_proposed(number, text) for number in range(len(KINDS))])


def _features(value: Column, before: Column, after: Column, kind: Column) -> list[Column]:
    """Numbers that describe the format of a proposal and what stands around it."""
    count = lambda signs: F.length(F.regexp_replace(value, f"[^{signs}]", ""))
    digits = _digits(value)
    groups = F.split(F.regexp_replace(value, "^[^0-9]+", ""), "[^0-9]+")
    size = lambda k: F.coalesce(F.length(F.get(groups, F.lit(k))), F.lit(0))
    named = lambda words: before.rlike(rf"(?i)(?<![a-z]){words}(?:[ .:=]+(?:no|number|me|us|at|on|is)?){{0,3}}[ .:=(]*$").cast("int")
    return [
        *[named(words) for words in NAMED.values()],
        *[size(k) for k in range(4)],
        value.startswith("(").cast("int"),
        value.startswith("0").cast("int"),
        value.rlike(r"^(?:19|20)[0-9]{2}[-./ ]|[-./ ](?:19|20)[0-9]{2}$").cast("int"),
        F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False).cast("int"),
        F.length(value),
        count("0-9"),
        count("A-Za-z"),
        count("."),
        count(" ()-"),
        F.size(F.split(value, "[^0-9]+")),
        value.startswith("+").cast("int"),
        value.contains("@").cast("int"),
        before.rlike("[=:\"'#]\\s*$").cast("int"),
        before.rlike("[A-Za-z0-9]$").cast("int"),
        after.rlike("^[A-Za-z0-9]").cast("int"),
        kind,
    ]


def _open(rows: DataFrame) -> DataFrame:
    """``row, p`` of the proposals that overlap no certain span of their row."""
    p = F.explode("proposed").alias("p")
    c = F.explode("certain").alias("c")
    proposed = rows.select("row", p).select("row", "p", F.col("p.end").alias("at"), F.lit(None).cast("int").alias("reach"))
    certain = rows.select("row", c).select("row", F.lit(None).alias("p"), F.col("c.start").alias("at"), F.col("c.end").alias("reach"))
    # Of the spans that start before a proposal's end, the one that reaches farthest.
    before = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    both = proposed.unionByName(certain).withColumn("reach", F.max("reach").over(before))
    return both.where("p IS NOT NULL AND (reach IS NULL OR reach <= p.start)").select("row", "p")


def _examples(contexts: list[tuple[str, str]], df: DataFrame, n: int) -> DataFrame:
    """Proposals in made-up texts, with ``label`` 1 for those that are personal data of their kind."""
    fields = "number int, text string, kind string, start int, end int"
    texts = df.sparkSession.createDataFrame(made_up_texts(contexts, n), fields)
    found = texts.select("*", F.explode(proposals(F.col("text"))).alias("p"))
    kind = F.get(F.array(*[F.lit(k) for k in KINDS]), F.col("p.kind"))
    inside = found.where((F.col("p.start") < F.col("end")) & (F.col("p.end") > F.col("start")))
    return inside.select("number", "p", (kind == F.col("kind")).cast("double").alias("label"))


def _thresholds(scored: DataFrame, precision: float) -> dict[int, float]:
    """By kind, the lowest hundredth of the score from which on a share of ``precision`` is personal."""
    bins = scored.groupBy("kind", F.floor(F.col("score") * 100).alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    sums: dict[int, tuple[int, float]] = {}
    out: dict[int, float] = {}
    for row in sorted(bins.collect(), key=lambda r: -r.bin):
        total, good = sums.get(row.kind, (0, 0.0))
        sums[row.kind] = total, good = total + row.n, good + row.good
        if good >= precision * total:
            out[row.kind] = row.bin / 100
    return out


def _added(rows: DataFrame, precision: float, max_rows: int) -> DataFrame | None:
    """``row, added``: proposals that the trees take for personal data and that touch no certain span; None without any."""
    open_ = saved(_open(rows), "privacy")
    around = open_.select("p.before", "p.after").orderBy(F.xxhash64("row", "p.start", "p.kind"), "p.before", "p.after").limit(1000).collect()
    if not around:
        return None
    features = _features(F.col("p.value"), F.col("p.before"), F.col("p.after"), F.col("p.kind"))
    names = [f"f{k}" for k in range(len(features))]
    assembler = VectorAssembler(inputCols=names, outputCol="features")

    def vectors(df: DataFrame, *kept: str) -> DataFrame:
        numbers = [f.cast("double").alias(n) for f, n in zip(features, names)]
        return assembler.transform(df.select(*kept, "p.kind", "p.start", "p.end", *numbers)).drop(*names)

    examples = saved(vectors(_examples([tuple(r) for r in around], rows, max_rows // 2), "number", "label"), "privacy")
    model = GBTClassifier(maxIter=20, maxDepth=5, seed=1).fit(examples.where("number % 3 > 0"))
    score = vector_to_array("probability")[1]
    thresholds = _thresholds(model.transform(examples.where("number % 3 = 0")).withColumn("score", score), precision)
    least = F.get(F.array(*[F.lit(thresholds.get(k, 2.0)) for k in range(len(KINDS))]), F.col("kind"))
    chosen = model.transform(vectors(open_, "row")).where(score >= least)
    return chosen.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).cast(SPAN).alias("added"))


def find_personal_data(
    df: DataFrame, text: str = "text", precision: float = 0.98, max_rows: int = 20_000, keep: list[str] | None = None
) -> DataFrame:
    """Add ``certain`` and ``spans``, both arrays of ``kind, start, end``, to every row.

    ``certain`` has what the strict patterns find, ``spans`` also what the
    trees add and values that the text calls a password, token or the like; places are code points, the end is exclusive.  Trees are fitted
    to made-up values in at most ``max_rows / 2`` texts; the threshold of each kind is
    the lowest at which a share of ``precision`` of the selected held-out values is
    personal.  Null and empty texts have no spans.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("certain", "spans")]
    value = F.coalesce(df[f"`{text}`"], F.lit(""))
    some = value.rlike("[0-9@]")
    blank = F.array()
    found = df.select(
        *[df[f"`{c}`"] for c in kept],
        F.monotonically_increasing_id().alias("_row"),
        F.when(some, certain_spans(value)).otherwise(blank.cast(SPAN)).alias("_certain"),
        F.when(some, proposals(value)).alias("_proposed"),
        F.when(value.rlike(SECRET), _secrets(value)).otherwise(blank.cast(SPAN)).alias("_secrets"),
    )
    rows = saved(found, "privacy")
    added = _added(
        rows.where("_proposed is not null").select(F.col("_row").alias("row"), F.col("_certain").alias("certain"), F.col("_proposed").alias("proposed")),
        precision,
        max_rows,
    )
    spans = F.concat("_certain", "_secrets")
    if added is not None:
        rows = rows.join(saved(added.withColumnRenamed("row", "_row").withColumnRenamed("added", "_added"), "privacy"), "_row", "left")
        spans = F.when(F.col("_added").isNull(), spans).otherwise(F.array_sort(F.concat(spans, "_added")))
    return rows.select(*[F.col(f"`{c}`") for c in kept], F.col("_certain").alias("certain"), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in NAMES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first names both."""
    names = F.array(*[F.lit(f"<{k}>") for k in NAMES])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def piece(chunk: Column, reach: Column, until: Column) -> Column:
        """The text from a chunk's first span to that of the next chunk, without what earlier spans cover."""
        first = chunk[0]["start"]

        def add(state: Column, s: Column) -> Column:
            start, end = s["start"] - first, s["end"] - first
            gap = F.substr(state["text"], state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
            name = F.when(start >= state["at"], F.get(names, s["kind"])).otherwise("")
            return F.struct(state["text"].alias("text"), F.greatest(end, state["at"]).alias("at"), F.concat(state["out"], gap, name).alias("out"))

        part = F.substr(text, first + 1, until - first)
        start = F.struct(part.alias("text"), F.greatest(reach - first, F.lit(0)).alias("at"), F.lit("").alias("out"))
        return F.aggregate(chunk, start, add, lambda s: F.concat(s["out"], F.substr(s["text"], s["at"] + 1, F.length(s["text"]))))

    def joined(chunks: Column) -> Column:
        reach = _earlier(chunks, lambda chunk: F.array_max(F.transform(chunk, lambda s: s["end"])), F.greatest)
        until = F.concat(F.transform(F.slice(chunks, F.lit(2), F.size(chunks)), lambda chunk: chunk[0]["start"]), F.array(F.length(text)))
        work = F.arrays_zip(chunks.alias("chunk"), reach.alias("reach"), until.alias("until"))
        start = F.substr(text, F.lit(1), chunks[0][0]["start"])
        return F.concat(start, F.array_join(F.transform(work, lambda w: piece(w["chunk"], w["reach"], w["until"])), ""))

    return F.when(F.size(spans) > 0, _let(_chunks(by_start), joined)).otherwise(text)
