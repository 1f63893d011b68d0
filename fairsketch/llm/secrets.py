"""Find and mask secrets: known forms by rule, other random strings by two character models.

Rules find assigned passwords and tokens, access keys and long hexadecimal strings. What they
miss is judged by two first-order Markov models of characters, one of random strings and one of
ordinary identifiers: a long string without white space is a secret if the first explains it
better by ``MARGIN``. Both learn from labelled samples: strings of the documents whose form tells
what they are, and made-up ones of every kind. Each kind weighs the same, so neither many hashes
nor many order numbers change what is found. All work is done by Spark's own functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.arrays import let, running
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

#: Kinds of the base rules in their order: pattern, group that holds the value, its least length.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A long string, and the kind of those that the models take for random.
CANDIDATE, RANDOM = r"[A-Za-z0-9+/_=-]{16,}", "random"
#: Natural logarithm of how much likelier a string must be under the model of random strings.
MARGIN = 12.0
#: Forms that tell a sample's kind. Values that rules found are random if they mix letters and
#: digits; other long strings are ordinary in these forms.
MIXED = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]{16,}$"
ORDINARY = {
    "letters": r"^[A-Za-z_-]*[A-Za-z][A-Za-z_-]*$",
    "numbers": r"^[0-9_/-]*[0-9][0-9_/-]*$",
    "uuid": r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "path": r"^/?([a-z][a-z_-]*[0-9]{0,4}/)+[a-z_-]*[0-9]{0,4}$",
    "ruler": r"^[+/_=-]+$",
}
#: Parts of made-up identifiers.
PARTS = ["get", "set", "user", "name", "value", "index", "request", "handler", "service", "config", "manager", "test", "data", "file", "list", "update"]
MADE = 500
_FIRST, _CODES = ord("+"), ord("z") - ord("+") + 1
#: What all pairs of one kind of samples weigh together, and how much weight a character's own
#: frequency has against the pairs seen.
_KIND_WEIGHT, _PRIOR = 5000.0, 20.0


def _spans(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """start, rank, end, from, to and value of every match: places in characters and in bytes.

    The lengths of the matches and of the text between them add up to their places.
    """
    all_of = lambda k: F.regexp_extract_all(text, F.lit(pattern), F.lit(k))
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), all_of(0).alias("m"), all_of(group).alias("value")), lambda p: p["m"].isNotNull())
    size = lambda p, length: (length(p["gap"]) + length(p["m"])).alias("n")
    ends = lambda p: running(F.transform(p, lambda x: F.struct(size(x, F.length), size(x, F.octet_length).alias("bytes"))),
                             lambda a, b: F.struct((a["n"] + b["n"]).alias("n"), (a["bytes"] + b["bytes"]).alias("bytes")))
    span = lambda p, end: F.struct(
        (end["n"] - F.length(p["m"])).alias("start"), F.lit(rank).alias("rank"), end["n"].alias("end"),
        (end["bytes"] - F.octet_length(p["m"])).alias("from"), end["bytes"].alias("to"), p["value"].alias("value"),
    )
    found = let(parts, lambda p: F.filter(F.zip_with(p, ends(p), span), lambda s: F.length(s["value"]) >= least))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_FOUND))


_SPAN = "start:int,rank:int,end:int,from:int,to:int"
_FOUND = f"array<struct<{_SPAN},value:string>>"


def base_spans(text: Column) -> Column:
    """The spans of all rules, by start, then by the order of the kinds."""
    return F.array_sort(F.concat(*(_spans(text, p, g, n, k) for k, (p, g, n) in enumerate(RULES.values()))))


def _apart(others: Column, base: Column) -> Column:
    """Those of ``others`` that touch no base span.

    Both are cut to their bounds first. A string that overlaps a span begins or ends inside it,
    or holds its start; so only the last span that starts before the string's end can matter,
    or an earlier one that reaches further.
    """
    reach = running(F.transform(base, lambda b: b["end"]), lambda a, b: F.greatest(a, b))
    starts = F.transform(base, lambda b: b["start"])
    return let(F.struct(starts.alias("starts"), reach.alias("reach")), lambda known: F.filter(others, lambda o: ~_reached(known, o)))


def _reached(known: Column, o: Column) -> Column:
    """Whether a span that starts before the end of ``o`` ends after its start: a search by halves."""
    halves = F.sequence(F.lit(30), F.lit(0), F.lit(-1))
    step = lambda n, bit: F.when(F.get(known["starts"], n + F.call_function("shiftleft", F.lit(1), bit) - 1) < o["end"], n + F.call_function("shiftleft", F.lit(1), bit)).otherwise(n)
    before = F.aggregate(halves, F.lit(0), step)
    return F.coalesce(F.get(known["reach"], before - 1) > o["start"], F.lit(False))


def scanned(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column text) with base: the rules' spans, and others: long strings apart from them."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("base", base_spans(F.col("text")))
    others = _spans(F.col("text"), CANDIDATE, 0, 16, len(RULES))
    return docs.withColumn("others", F.when(F.size("base") == 0, others).otherwise(let(F.col("base"), lambda base: _apart(others, base))))


def labelled_samples(found: DataFrame) -> DataFrame:
    """``kind, random, value``: strings of scanned texts whose form tells their kind, each once."""
    kind = F.coalesce(*(F.when(F.col("value").rlike(form), name) for name, form in ORDINARY.items()))
    keys = found.select(F.explode("base").alias("s")).where(F.col("s.rank") < 2).select(
        F.when(F.col("s.rank") == 1, "access").when(F.col("s.value").rlike(MIXED), "assigned").alias("kind"), F.lit(True).alias("random"), "s.value",
    )
    ordinary = found.select(F.explode("others.value").alias("value")).select(kind.alias("kind"), F.lit(False).alias("random"), "value")
    return keys.union(ordinary).where(F.col("kind").isNotNull()).distinct()


def made_samples(spark: SparkSession) -> DataFrame:
    """``kind, random, value``: made-up strings of each kind, the same in every run."""
    draw = lambda i, n, salt: F.pmod(F.xxhash64("id", i, F.lit(salt)), F.lit(n)).cast("int")
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"

    def string(alphabet: str, size: int) -> Column:
        one = lambda i: F.substring(F.lit(alphabet), draw(i, len(alphabet), size) + 1, F.lit(1))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(size)), one), "")

    part = lambda k: F.array(*(F.lit(p) for p in PARTS))[draw(F.lit(k), len(PARTS), 0)]
    words = [part(k) for k in range(4)]
    kinds = {
        "made": (True, string(digits + letters + letters.upper(), 40)),
        "letters": (False, F.concat(words[0], *(F.initcap(w) for w in words[1:]))),
        "snake": (False, F.concat_ws("_", *words)),
        "numbers": (False, string(digits, 20)),
        "dates": (False, F.date_format(F.timestamp_seconds(F.lit(10**9) + draw(F.lit(0), 10**9, 1)), "yyyy-MM-dd_HH-mm-ss")),
        "uuid": (False, F.concat_ws("-", *(string(digits + "abcdef", n) for n in (8, 4, 4, 4, 12)))),
        "path": (False, F.concat(F.lit("/"), F.concat_ws("/", *words), F.pmod("id", F.lit(100)).cast("string"))),
        "ruler": (False, F.repeat(F.substring(F.lit("=-_+/"), draw(F.lit(0), 5, 2) + 1, F.lit(1)), F.lit(24))),
    }
    rows = [F.struct(F.lit(k).alias("kind"), F.lit(r).alias("random"), v.alias("value")) for k, (r, v) in kinds.items()]
    return spark.range(MADE).select(F.inline(F.array(*rows)))


def character_model(samples: DataFrame) -> list[float]:
    """How much likelier each pair of neighbouring characters is in random strings than in ordinary ones.

    ``samples`` has ``kind, random, value``. The result holds, for each first character, the
    logarithm of the ratio of each second one's chances. Only counts by kind and pair, at most
    80 x 80 of each kind, reach the driver.
    """
    places = lambda b: F.transform(F.sequence(F.lit(1), F.octet_length(b) - 1), lambda i: F.substring(b, i, F.lit(2)).cast("string"))
    pairs = samples.where(F.octet_length("value") > 1).select("kind", "random", F.explode(let(F.encode("value", "UTF-8"), places)).alias("pair"))
    counts = pairs.where(F.col("pair").rlike("^[+-z]{2}$")).groupBy("kind", "random", "pair").count().collect()
    whole: dict[tuple[str, bool], int] = {}
    for r in counts:
        whole[r["kind"], r["random"]] = whole.get((r["kind"], r["random"]), 0) + r["count"]
    weights = {label: [0.0] * _CODES**2 for label in (True, False)}
    for r in counts:
        a, b = (ord(c) - _FIRST for c in r["pair"])
        weights[r["random"]][a * _CODES + b] += _KIND_WEIGHT * r["count"] / whole[r["kind"], r["random"]]
    random, ordinary = (_chances(weights[label]) for label in (True, False))
    return [log(p / q) for p, q in zip(random, ordinary, strict=True)]


def _chances(weights: list[float]) -> list[float]:
    """The chance of each second character after each first one, mixed with its chance anywhere."""
    anywhere = [(sum(weights[b::_CODES]) + 1) / (sum(weights) + _CODES) for b in range(_CODES)]
    rows = [weights[a * _CODES : (a + 1) * _CODES] for a in range(_CODES)]
    return [(w + _PRIOR * p) / (sum(row) + _PRIOR) for row in rows for w, p in zip(row, anywhere, strict=True)]


def randomness(value: Column, model: list[float]) -> Column:
    """How much likelier a string is random than an identifier (natural logarithm)."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def ratio(b: Column) -> Column:
        code = lambda i: F.ascii(F.substring(b, i, F.lit(1)).cast("string")) - _FIRST
        return F.aggregate(F.sequence(F.lit(2), F.octet_length(b)), F.lit(0.0), lambda total, i: total + table[code(i - 1) * _CODES + code(i)])

    return let(F.encode(value, "UTF-8"), ratio)


def find_secrets(docs: DataFrame, model: list[float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, base and spans of every row: arrays of start, rank, end, from and to.

    ``start`` and ``end`` count code points, ``from`` and ``to`` bytes. ``rank`` is the kind's
    place in ``RULES``, or their number for strings that the character models find. Without a
    model one is trained on the documents' own strings and made-up ones. Null and empty texts
    have no spans; repeated rows are each scanned. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = written(scanned(docs).select("doc_id", "base", "others"), "strings")
    if model is None:
        model = character_model(labelled_samples(found).union(made_samples(docs.sparkSession)))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(*(s[c.split(":")[0]].alias(c.split(":")[0]) for c in _SPAN.split(","))))
    random = F.filter("others", lambda o: randomness(o["value"], model) >= MARGIN)
    return found.select("doc_id", bare(F.col("base")).alias("base"), F.array_sort(F.concat(bare(F.col("base")), bare(random))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in (*RULES, RANDOM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span (sorted by start) replaced by a mask; spans that overlap share one."""

    def parts(known: Column) -> Column:
        cut = lambda start, end: F.substring(known["bytes"], start + 1, end - start).cast("string")
        before = lambda i: F.when(i > 0, F.get(known["reach"], i - 1)).otherwise(0)
        shown = lambda s, i: F.when(s["from"] >= before(i), F.concat(cut(before(i), s["from"]), F.lit(mask))).otherwise("")
        end = F.coalesce(F.element_at(known["reach"], -1), F.lit(0))
        return F.concat(F.array_join(F.transform(known["spans"], shown), ""), cut(end, F.octet_length(known["bytes"])))

    reach = running(F.transform(spans, lambda s: s["to"]), lambda a, b: F.greatest(a, b))
    known = F.struct(F.encode(text, "UTF-8").alias("bytes"), spans.alias("spans"), reach.alias("reach"))
    return F.when(F.size(spans) == 0, text).otherwise(let(known, parts))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts and a digest of the rules' spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    # Spark hands a second parameter the element's index, so the lambda must have one alone.
    number = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    counts = [number(rank).alias(f"n_{kind}") for rank, kind in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
