"""Find credentials in texts: known forms, and strings that pass as random.

Three forms are matched by pattern. Any other long string of an encoding's
alphabet is put through tests of randomness for the encoding it seems to be in:
chi-squared tests of uniform symbols and of uniform kinds of symbols (halves of
the letters, digits), a runs test and a test of serial correlation.

Random strings agree with the tests to every degree equally often; ordinary ones
hardly ever agree well. So the strings that agree well tell how many of one
encoding and length class are random, and how many of those that agree less are
not. A string is reported as ``random`` as long as at most ``RATE`` of the
reports of its class are ordinary strings by this estimate.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierarchy_engine.llm.columns import unused_name
from hierarchy_engine.workspace import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ENCODED = r"[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "random")
RATE = 0.05
# Symbols of the encodings in the order of their values. In the URL form of base64, - and _ stand for + and /.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower32": "abcdefghijklmnopqrstuvwxyz234567",
    "upper36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "lower36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# The last symbol of each kind in these alphabets: halves of the letters, digits.
KINDS_OF_SYMBOLS = {
    "hex": [10, 16],
    "base32": [13, 26, 32],
    "lower32": [13, 26, 32],
    "upper36": [13, 26, 36],
    "lower36": [13, 26, 36],
    "base64": [13, 26, 39, 52, 64],
}
# Evidence against randomness is counted in tenths of -log10 p, up to this many. Strings that agree
# well have less than the second number (p above a half); with the third (p below 0.01) any string is ordinary.
_STEPS, _AGREES, _ORDINARY = 300, 3, 20
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, extra: str = "") -> Column:
    """Spans of all matches of ``pattern`` from left to right, in code points.

    The pieces between matches, in turn with the matches, give the positions.
    ``extra`` adds a field with the matched string.
    """
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    span_type = _SPAN.replace("end:int", f"end:int{extra}")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        fields = [start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")]
        fields += [pair["hit"].alias("hit")] if extra else []
        keep = pair["hit"].isNotNull()
        if kind == 0:
            keep = keep & (F.length(F.regexp_extract(pair["hit"], pattern, 1)) >= 6)
        spans = F.when(keep, F.concat(state["spans"], F.array(F.struct(*fields)))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(span_type)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(none)


def _encoding(token: Column) -> Column:
    """The narrowest encoding a string fits. Every string has one, so the tests judge them all."""
    return (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit("hex"))
        .when(token.rlike("^[A-Z2-7]+$"), F.lit("base32"))
        .when(token.rlike("^[a-z2-7]+$"), F.lit("lower32"))
        .when(token.rlike("^[A-Z0-9]+$"), F.lit("upper36"))
        .when(token.rlike("^[a-z0-9]+$"), F.lit("lower36"))
        .otherwise(F.lit("base64"))
    )


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, by its usual logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _chi_squared_z(statistic: Column, cells: Column) -> Column:
    """A chi-squared statistic as a value of the standard normal distribution (Wilson and Hilferty)."""
    free = 2 / (9 * (cells - 1))
    return (F.pow(statistic / (cells - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free)


def randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add ``p`` to ``tokens`` (``hit``, ``encoding``): how well the string agrees with random symbols.

    ``p`` is the chance that random symbols do as badly in the worst of the four tests.
    """
    last = F.create_map(*[x for name, ends in KINDS_OF_SYMBOLS.items() for x in (F.lit(name), F.array(*[F.lit(float(e)) for e in ends]))])
    table = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])
    plain = F.translate("hit", "-_", "+/")
    symbols = F.when(F.col("encoding") == "hex", F.lower(plain)).otherwise(plain)
    values = F.transform(F.split("_symbols", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))
    counted = (
        tokens.withColumn("_symbols", symbols)
        .withColumn("_alphabet", table[F.col("encoding")])
        .withColumn("_n", F.length("_symbols").cast("double"))
        .withColumn("_k", F.length("_alphabet").cast("double"))
        .withColumn("_values", values)
    )
    zero = F.lit(0.0)
    squares = F.aggregate(
        F.array_distinct(F.split("_symbols", "")),
        zero,
        lambda s, c: s + F.pow(F.col("_n") - F.length(F.replace(F.col("_symbols"), c)), F.lit(2.0)),
    )
    half, n, k = (F.col("_k") + 1) / 2, F.col("_n"), F.col("_k")
    pairs = F.arrays_zip(
        F.slice("_values", F.lit(1), F.size("_values") - 1).alias("a"), F.slice("_values", F.lit(2), F.size("_values") - 1).alias("b")
    )
    runs = F.aggregate(pairs, F.lit(1.0), lambda s, p: s + ((p["a"] > half) != (p["b"] > half)).cast("double"))
    high = F.aggregate("_values", zero, lambda s, v: s + (v > half).cast("double"))
    serial = F.aggregate(pairs, zero, lambda s, p: s + (p["a"] - half) * (p["b"] - half))
    ends = last[F.col("encoding")]

    def add_kind(state: Column, end: Column) -> Column:
        found = F.size(F.filter("_values", lambda v: (v > state["end"]) & (v <= end))).cast("double")
        expected = n * (end - state["end"]) / k
        return F.struct(end.alias("end"), (state["sum"] + F.pow(found - expected, F.lit(2.0)) / expected).alias("sum"))

    kinds = F.aggregate(ends, F.struct(zero.alias("end"), zero.alias("sum")), add_kind, lambda s: s["sum"])
    tested = counted.withColumns({"_squares": squares, "_runs": runs, "_high": high, "_serial": serial, "_kinds": kinds})
    z_uniform = _chi_squared_z(k * F.col("_squares") / n - n, k)
    z_kinds = _chi_squared_z(F.col("_kinds"), F.size(ends))
    both = 2 * F.col("_high") * (n - F.col("_high"))
    spread = F.sqrt(F.greatest(F.lit(1e-9), both * (both - n) / (n * n * (n - 1))))
    z_runs = F.when(both > 0, (F.col("_runs") - both / n - 1) / spread).otherwise(8.0)
    z_serial = F.col("_serial") * 12 / ((k * k - 1) * F.sqrt(n - 1))
    least = F.least(_upper_tail(z_uniform), _upper_tail(z_kinds), 2 * _upper_tail(F.abs(z_runs)), 2 * _upper_tail(F.abs(z_serial)))
    worst = F.least(F.lit(1.0), least)
    return tested.withColumn("p", F.greatest(worst, 1 - F.pow(1 - worst, F.lit(4.0)))).select(*tokens.columns, "p")


def report_limits(tested: DataFrame, rate: float = RATE) -> DataFrame:
    """``limit`` per ``encoding`` and ``length_class``: strings with less evidence against randomness are reported.

    What a limit would report beyond the random strings expected there, and beyond
    chance (one standard deviation), are ordinary strings. The largest limit
    counts whose share of them is at most ``rate``. A class without a limit has
    no reports. At most 301 counts per class are compared, whatever the corpus.
    """
    counts = tested.groupBy("encoding", "length_class", "evidence").count()
    by_class = Window.partitionBy("encoding", "length_class")
    reported = F.sum("count").over(by_class.orderBy("evidence"))
    agreeing = F.sum(F.when(F.col("evidence") < _AGREES, F.col("count")).otherwise(0)).over(by_class)
    random = agreeing * (1 - F.pow(F.lit(10.0), -F.col("limit") / 10)) / (1 - 10 ** (-_AGREES / 10))
    ordinary = reported - random - F.sqrt(reported)
    limits = counts.withColumn("limit", F.col("evidence") + 1).withColumn("_passed", ordinary <= rate * reported)
    return limits.where(F.col("_passed") & (F.col("limit") <= _ORDINARY)).groupBy("encoding", "length_class").agg(F.max("limit").alias("limit"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs`` (``doc_id``, ``text``).

    ``secrets`` is an array of ``start``, ``kind`` (index into ``KINDS``) and
    ``end`` in order of start, then kind; positions are code points, the end is
    exclusive. Spans of different kinds may overlap, but a random string is only
    reported where no known form covers part of it. A null text counts as empty
    and has none. Repeated rows each keep their own result.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.concat(*[_spans(text, pattern, kind) for kind, pattern in enumerate((ASSIGN, ACCESS, HEX))]).alias("known"),
        _spans(text, ENCODED, 3, ",hit:string").alias("others"),
    )
    free = F.filter(
        "others",
        lambda o: ~F.exists(F.col("known"), lambda s: (s["start"] < o["end"]) & (s["end"] > o["start"])),
    )
    found = materialize(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "known", free.alias("others")))
    tokens = found.where(F.size("others") > 0).select("row", F.inline("others")).withColumn("encoding", _encoding(F.col("hit")))
    evidence = F.least(F.lit(_STEPS), F.floor(-10 * F.log10("p"))).cast("int")
    tested = materialize(
        randomness_tests(tokens)
        .withColumn("evidence", evidence)
        .withColumn("length_class", F.least(F.lit(12), F.floor(F.log2(F.length("hit")))))
        .select("row", "start", "kind", "end", "encoding", "length_class", "evidence")
    )
    limits = report_limits(tested)
    random = (
        tested.join(F.broadcast(limits), ["encoding", "length_class"])
        .where("evidence < limit")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("random"))
    )
    secrets = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(_SPAN))))
    return found.join(random, "row", "left").select("doc_id", secrets.alias("secrets"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with all columns, each secret in ``text`` replaced by ``mark`` and ``n_chars`` counted anew.

    Rows whose text holds no secret stay as they are. Repeated rows and rows without an id each give one.
    """
    secrets = unused_name(docs, "secrets")
    # The whole row stands in for its id, so it travels with its own secrets.
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("doc_id"), "text")).select("doc_id.*", F.col("secrets").alias(secrets))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(secrets, start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    holds = F.size(secrets) > 0
    marked = found.withColumn("text", F.when(holds, rest).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.when(holds, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return marked.select(docs.columns)
