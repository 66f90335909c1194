"""Secrets in texts: assigned passwords, access keys, long hex strings, and other strings that look drawn at random.

The last kind is found by a battery of tests on every long string without spaces. Its
encoding is inferred from the characters it uses. Random strings use that alphabet
evenly (chi-squared), change between its halves as often as chance has it (runs), and
their neighbouring characters are unrelated (serial correlation). Short strings pass
such tests easily, so each one that does is also weighed by how often ordinary text of its
length would look as even; a false-discovery bound for each length decides how rare that
must be. Everything is made of Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import written_copy

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds of secrets, in the order in which they are listed where they start together.
KINDS = ["assign", "access", "hex", "random"]
RANDOM = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Encodings by the characters that a string uses, narrowest first. Plain numbers are no secrets.
ENCODINGS = [
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: How often two characters of ordinary text are equal: at least this, and at least so many times the chance of it.
EQUAL_LETTERS, EQUAL_TO_CHANCE = 1 / 15, 1.75
#: A random string fails one of the tests this rarely.
RANDOM_FAILS = 0.001
#: Steps in which evidence is kept: tenths of a power of ten, up to 10^-30.
STEPS = 300
#: Matches whose places are added up one by one.
RUN = 1000


def _running_totals(values: Column) -> Column:
    """The sum of an array's elements up to each one.

    Runs of elements are summed each for itself and then moved by what lies before, so
    that the time grows little faster than the array.
    """

    def totals(run: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("all"))
        add = lambda s, x: F.struct((s.sum + x).alias("sum"), F.concat(s.all, F.array(s.sum + x)).alias("all"))
        return F.aggregate(run, start, add)

    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
        lambda k: totals(F.slice(values, k * RUN + 1, F.lit(RUN))),
    )
    before = totals(F.transform(runs, lambda r: r.sum)).all
    moved = F.zip_with(runs, before, lambda r, t: F.transform(r.all, lambda x: x + t - r.sum))
    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(F.flatten(moved))


def _steps(text: Column, pattern: str, matches: Column) -> Column:
    """For each match, its length and that of the text since the one before."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    lengths = F.zip_with(gaps, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
    return F.when(F.size(matches) == 0, F.array().cast("array<bigint>")).otherwise(lengths)


def _with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds ``name``: all matches with their ``text`` and first and next character's places, ``start`` and ``stop``."""
    return (
        rows.withColumn("_matches", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
        .withColumn("_steps", _steps(F.col("_text"), pattern, F.col("_matches")))
        .withColumn("_stops", _running_totals(F.col("_steps")))
        .withColumn(
            name,
            F.zip_with(
                "_stops",
                "_matches",
                lambda stop, match: F.struct(
                    (stop - F.length(match)).alias("start"), stop.alias("stop"), match.alias("text")
                ),
            ),
        )
        .drop("_matches", "_steps", "_stops")
    )


def _normal_tail(z: str) -> Column:
    """How likely a normal variable is the value of column ``z`` or more, within a few percent of the right value."""
    tail = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * F.col(z) * F.col(z))
    return F.when(F.col(z) >= 0, tail).otherwise(1 - tail)


def _chi_squared_z(statistic: Column, freedom: Column) -> Column:
    """A chi-squared variable as a standard normal one (cube roots are nearly normal)."""
    part = 2 / (9 * freedom)
    return (F.pow(statistic / freedom, F.lit(1 / 3)) - (1 - part)) / F.sqrt(part)


def with_randomness(strings: DataFrame, string: str) -> DataFrame:
    """Adds how random the characters of ``string`` are.

    ``fails``: how likely a random string does worse in the worst of the three tests, times three;
    ``ordinary``: how likely ordinary text of that length is as even. Both are 1 at most.
    """
    body = F.translate(F.rtrim(F.col(string), F.lit("=")), "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    rows = strings.withColumn("_body", body).withColumn("_alphabet", alphabet)
    rows = rows.withColumn("_letters", F.split("_body", "")).withColumn("_n", F.length("_body").cast("double"))
    # What is counted in the letters is the same for each distinct one.
    times = lambda c: F.pow(F.col("_n") - F.length(F.replace("_body", c)), F.lit(2.0))
    rows = rows.withColumn("_squares", F.aggregate(F.array_distinct("_letters"), F.lit(0.0), lambda s, c: s + times(c)))
    rows = rows.withColumn("_places", F.transform("_letters", lambda c: F.instr(F.col("_alphabet"), c).cast("double")))
    rows = rows.withColumn("_k", F.length("_alphabet").cast("double"))
    halves = lambda v: (v > F.col("_k") / 2).cast("double")
    total = lambda values, of: F.aggregate(values, F.lit(0.0), lambda s, v: s + F.coalesce(of(v), F.lit(0.0)))
    off = lambda v: v - F.col("_mean")
    following = F.expr("slice(_places, 2, size(_places))")
    rows = rows.withColumns(
        {
            "_even": F.col("_k") * F.col("_squares") / F.col("_n") - F.col("_n"),
            "_excess": F.col("_n") * (F.greatest(F.lit(EQUAL_LETTERS) * F.col("_k"), F.lit(EQUAL_TO_CHANCE)) - 1),
            "_upper": total(F.col("_places"), halves),
            "_mean": total(F.col("_places"), lambda v: v) / F.col("_n"),
            "_changes": total(F.zip_with(following, "_places", lambda w, v: F.abs(halves(v) - halves(w))), lambda v: v),
        }
    )
    rows = rows.withColumns(
        {
            "_scale": (F.col("_k") - 1 + 2 * F.col("_excess")) / (F.col("_k") - 1 + F.col("_excess")),
            "_runs": 2 * F.col("_upper") * (F.col("_n") - F.col("_upper")) / F.col("_n"),
            "_variance": F.greatest(total(F.col("_places"), lambda v: off(v) * off(v)), F.lit(1e-9)),
            "_products": total(F.zip_with(following, "_places", lambda w, v: off(v) * off(w)), lambda v: v),
        }
    )
    # How far each measure is from what is expected of random strings, and evenness from that of ordinary text.
    spread = F.sqrt(F.greatest(F.col("_runs") * (F.col("_runs") - 1) / (F.col("_n") - 1), F.lit(1e-9)))
    freedom = (F.col("_k") - 1 + F.col("_excess")) / F.col("_scale")
    rows = rows.withColumns(
        {
            "_z_even": _chi_squared_z(F.col("_even"), F.col("_k") - 1),
            "_z_runs": F.abs(F.col("_changes") - F.col("_runs")) / spread,
            "_z_serial": F.abs(F.col("_products") / F.col("_variance") + 1 / F.col("_n")) * F.sqrt("_n"),
            "_z_ordinary": -_chi_squared_z(F.col("_even") / F.col("_scale"), freedom),
        }
    )
    tests = [_normal_tail("_z_even"), 2 * _normal_tail("_z_runs"), 2 * _normal_tail("_z_serial")]
    rows = rows.withColumns(
        {"fails": F.least(3 * F.least(*tests), F.lit(1.0)), "ordinary": _normal_tail("_z_ordinary")}
    )
    return rows.select(*strings.columns, "fails", "ordinary")


def accepted(strings: DataFrame, false_share: float) -> DataFrame:
    """The rows of ``with_randomness`` that are random, of which about ``false_share`` at most are ordinary text.

    The bound holds among strings of similar length, counted over all rows (Benjamini and Hochberg's procedure).
    """
    step = F.floor(-10 * F.log10(F.greatest("ordinary", F.lit(10.0 ** (-STEPS / 10))))).cast("int")
    tested = strings.withColumn("_step", F.when(F.col("fails") >= RANDOM_FAILS, step).otherwise(0)).withColumn(
        "_length", F.floor(2 * F.log2(F.col("stop") - F.col("start"))).cast("int")
    )
    at_least = Window.partitionBy("_length").orderBy(F.desc("_step"))
    limits = (
        tested.groupBy("_length", "_step")
        .agg(F.count(F.lit(1)).alias("_strings"))
        .withColumn("_found", F.sum("_strings").over(at_least))
        .withColumn("_all", F.sum("_strings").over(Window.partitionBy("_length")))
        .where((F.col("_step") > 0) & (F.pow(F.lit(10.0), -F.col("_step") / 10) * F.col("_all") <= false_share * F.col("_found")))
        .groupBy("_length")
        .agg(F.min("_step").alias("_limit"))
    )
    return tested.join(F.broadcast(limits), "_length").where("_step >= _limit").drop("_length", "_step", "_limit")


def find_secrets(docs: DataFrame, text: str = "text", carry: list[str] | None = None, false_share: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``: every secret's ``kind`` and the places of its first and next character, ``start`` and ``stop``.

    Kinds, found each for itself from left to right: ``assign``, a value of 8 characters or more set to a name such as
    ``password`` (the place is that of the whole assignment); ``access``, ``AKIA`` and 12 capitals or
    digits or more; ``hex``, 32 lower-case hex digits or more; ``random``, other strings of
    20 characters or more that look drawn at random, of which about ``false_share`` may be ordinary text. Sorted by
    start, then in that order. Null and empty texts have none. Every row stays and is searched for itself. Only the columns
    ``carry`` are kept, by default all; one named ``secrets`` is replaced.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c != "secrets"]
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("_row"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"),
    )
    for kind, pattern in zip(KINDS, [ASSIGNMENT, ACCESS_KEY, HEX, RANDOM], strict=True):
        rows = _with_matches(rows, kind, pattern)
    value = lambda m: F.regexp_extract(m.text, ASSIGNMENT, 2)
    known = [F.filter("assign", lambda m: F.length(value(m)) >= 8), F.col("access"), F.col("hex")]
    place = lambda kind: lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.stop.alias("stop"))
    places = [F.transform(found, place(kind)) for kind, found in enumerate(known)]
    # Hex strings and plain numbers are not tested again.
    tested = F.filter("random", lambda m: ~m.text.rlike("^([0-9a-f]{32,}|[0-9]+)=*$"))
    searched = written_copy(
        rows.select(
            "_row", F.concat(*places).alias("_known"), tested.alias("_tested"), F.monotonically_increasing_id().alias("_id")
        ),
        "secrets",
    )
    strings = searched.select("_id", F.explode("_tested").alias("_string")).select("_id", "_string.*")
    weighed = written_copy(with_randomness(strings, "text").drop("text"), "secrets")
    random = (
        accepted(weighed, false_share)
        .groupBy("_id")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "stop")).alias("_random"))
    )
    every = F.concat("_known", F.coalesce("_random", F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")))
    named = F.transform(
        F.array_sort(every),
        lambda s: F.struct(
            F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1).alias("kind"), s.start.alias("start"), s.stop.alias("stop")
        ),
    )
    found = searched.join(random, "_id", "left").select("_row", named.alias("secrets"))
    return found.select(*(F.col("_row")[c].alias(c) for c in kept), "secrets")
