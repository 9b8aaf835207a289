"""Search for secrets in texts: known forms, and strings that look random.

Three patterns find credentials by their form: assignments to names such as
``password``, access keys, and long hexadecimal strings.  All other long strings
are candidates.  Each gets the alphabet it seems to be encoded in, and a
battery of tests: a chi-squared test of the alphabet's uniformity asks whether
the characters repeat as in ordinary strings, and a runs test and a
serial-correlation test whether their order has a pattern.  As short strings
prove little, the false discovery rate is held separately for each band of
lengths, over the candidates of the whole corpus.  Only DataFrame functions
are used.

A NULL text is empty.  Repeated rows are scanned one by one.  An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage

# Patterns of the known forms, in the order in which equal starts are listed.
ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX))
# A long string over the characters of common encodings.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
MASK = "[secret]"

# Alphabet size of an encoding and the chance that two characters of an ordinary string agree.
HEX_ALPHABET, WORD_ALPHABET = (16, 0.115), (64, 0.06)
# Bands of string lengths, by their lower ends.
BANDS = (20, 28, 40, 64, 128)
FALSE_DISCOVERIES = 0.05
# Two-sided limit of the order tests (one random string in a thousand lies beyond).
ORDER_LIMIT = 3.3


def found(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, end, kind, value) of the pattern's matches, in code points.

    The pieces between the matches give their positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    state = "struct<at:int,spans:array<struct<start:int,end:int,kind:string,value:string>>>"

    def step(s, x):
        start = s["at"] + F.length(x["piece"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).alias("spans")
                        ).cast(state)

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(hits)).alias("piece"),
                         hits.alias("hit"))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(state),
                         step, lambda s: s["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), walked).otherwise(none)


def _normal(z: Column) -> Column:
    """Normal distribution function, by its logistic approximation."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _chance(value: Column) -> Column:
    """Chance that an ordinary string looks as random as this one; 1 if its order has a pattern."""
    n = F.length(value)
    is_hex = F.rlike(value, F.lit("^(?:[0-9a-f]+|[0-9A-F]+)$"))
    size, agree = (F.when(is_hex, F.lit(a)).otherwise(F.lit(b)).cast("double")
                   for a, b in zip(HEX_ALPHABET, WORD_ALPHABET))
    squares = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda s, c: s + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    chi2 = size * squares / n - n
    shift = (n - 1) * (size * agree - 1)
    uniform = _normal((chi2 - (size - 1 + shift)) / F.sqrt(2 * (size - 1 + 2 * shift)))
    # Places of the characters in their alphabet, from -1 to 1, are summed up in one pass.
    order = F.lit("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_=")
    names = ("n", "first", "last", "high", "changes", "total", "squares", "products")
    state = "struct<" + ",".join(f"{c}:double" for c in names) + ">"

    def add(s, place):
        begins = s["n"] == 0
        new = (s["n"] + 1, F.when(begins, place).otherwise(s["first"]), place,
               s["high"] + (place > 0).cast("double"),
               s["changes"] + (~begins & ((place > 0) != (s["last"] > 0))).cast("double"),
               s["total"] + place, s["squares"] + place * place,
               s["products"] + place * s["last"])
        return F.struct(*[x.cast("double").alias(c) for x, c in zip(new, names)])

    def has_pattern(s):
        n, high, mean = s["n"], s["high"], s["total"] / s["n"]
        both = 2 * high * (n - high)
        runs_z = (s["changes"] - both / n) / F.sqrt(F.greatest(
            both * (both - n) / (n * n * (n - 1.0)), F.lit(0.01)))
        spread = F.greatest(s["squares"] - n * mean * mean, F.lit(1e-9))
        serial = (s["products"] - mean * (2 * s["total"] - s["first"] - s["last"])
                  + (n - 1) * mean * mean) / spread * F.sqrt(n)
        return (F.abs(runs_z) > ORDER_LIMIT) | (F.abs(serial) > ORDER_LIMIT)

    places = F.transform(
        F.split(F.when(is_hex, F.lower(value)).otherwise(value), ""), lambda c: F.instr(order, c))
    scaled = F.transform(places, lambda x: 2.0 * x)
    patterned = F.aggregate(
        F.zip_with(scaled, F.array_repeat(size, n), lambda x, k: x / k - 1),
        F.struct(*[F.lit(0.0).alias(c) for c in names]).cast(state), add, has_pattern)
    return F.when(patterned, F.lit(1.0)).otherwise(uniform)


def scanned(docs: DataFrame) -> DataFrame:
    """Add ``known``, the spans of known forms, and ``maybe``, candidates with their chance."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(found(text, ASSIGN, "assign"), lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    known = F.concat(assigned, *[found(text, p, k) for k, p in KINDS[1:]])
    rows = docs.withColumns({"known": known, "__maybe": found(text, CANDIDATE, RANDOM)})
    apart = F.filter("__maybe", lambda m: ~F.exists(
        "known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))

    def band(m):
        return sum((m["end"] - m["start"] >= b).cast("int") for b in BANDS)

    return rows.withColumn("maybe", F.transform(apart, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"),
        band(m).alias("band"), _chance(m["value"]).alias("chance")))).withColumn(
        "known", F.transform("known", lambda k: F.struct(k["start"], k["end"], k["kind"]))
    ).drop("__maybe")


def discovery_limits(rows: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """Highest chance that counts as a discovery, per band of lengths.

    Chances are counted in steps of a tenth of a power of ten.  A step is
    accepted if the candidates up to it are so many that at most ``rate`` of
    them are expected by chance.  One row per band comes to the driver.
    """
    found_ = rows.select(F.explode("maybe").alias("m")).select("m.band", F.ceil(
        10 * F.log10(F.greatest("m.chance", F.lit(1e-30)))).alias("step"))
    counts = found_.groupBy("band", "step").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("band").orderBy("step")
    accepted = counts.withColumns({
        "upto": F.sum("n").over(upto), "all": F.sum("n").over(Window.partitionBy("band"))}
    ).filter(F.pow(F.lit(10.0), F.col("step") / 10) * F.col("all") <= rate * F.col("upto"))
    return {r["band"]: 10 ** (r["step"] / 10)
            for r in accepted.groupBy("band").agg(F.max("step").alias("step")).collect()}


def all_spans(limits: dict[int, float]) -> Column:
    """Known spans and discoveries, by start and then in the order of the kinds."""
    def accepted(m):
        return sum((F.when(m["band"] == b, F.lit(x)).otherwise(0.0) for b, x in limits.items()),
                   F.lit(0.0))

    random = F.transform(F.filter("maybe", lambda m: m["chance"] <= accepted(m)),
                         lambda m: F.struct(m["start"], m["end"], m["kind"]))
    return in_order(F.concat("known", random))


def in_order(spans: Column) -> Column:
    rank = F.array(*[F.lit(k) for k, _ in KINDS], F.lit(RANDOM))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.sort_array(keyed)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    rows = cut_lineage(scanned(docs.select("doc_id", "text")).drop("text"), "secret_spans")

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k, _ in KINDS],
        F.sha2(listed(in_order(F.col("known"))), 256).alias("base_sha256"),
        listed(all_spans(discovery_limits(rows))).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``, and ``n_chars`` brought up to date.

    The texts are scanned again where they are read, so none is shuffled.
    """
    rows = cut_lineage(scanned(docs.select("text")).select("maybe"), "secret_spans")
    limits = discovery_limits(rows)
    packed = scanned(docs.select(F.struct("*").alias("__row"), "text")).withColumn(
        "__spans", all_spans(limits))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(s, x):
        new = x["start"] >= s["at"]
        done = F.when(new, F.concat(s["done"], F.substring(
            F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(MASK))).otherwise(s["done"])
        return F.struct(done.alias("done"), F.greatest(s["at"], x["end"]).alias("at"))

    clean = F.aggregate("__spans", start, step, lambda s: F.concat(s["done"], F.substring(
        F.col("text"), s["at"] + 1, F.length("text"))))
    packed = packed.withColumn("__clean", F.when(F.size("__spans") > 0, clean).otherwise(
        F.col("text")))
    new = {"text": F.col("__clean"), "n_chars": F.length("__clean")}
    types = dict(docs.dtypes)
    return packed.select(*[
        F.when(F.size("__spans") > 0, new[c].cast(types[c])).otherwise(F.col("__row")[c]).alias(c)
        if c in new else F.col("__row")[c].alias(c) for c in docs.columns])
