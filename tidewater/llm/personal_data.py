"""Personal data in texts: known kinds by their form, others by the company they keep.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Many identifiers have no fixed form, such as local phone numbers,
mistyped cards or customer numbers. They are found by bootstrapping: the known
finds are seeds, and the word before an identifier together with the
identifier's shape is a pattern. Patterns and the identifiers that stand in
them form a graph. A pattern is trusted as far as its identifiers are known
to be personal, identifiers inherit the trust of their patterns, and a few
rounds of this spread from the seeds. What stands in well-trusted patterns is
reported as kind ``context``.

Everything is a Spark expression or join; no Python runs in the tasks. Texts
are read once. Later steps work on the identifiers only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_path

#: Rounds in which trust spreads over the graph.
ROUNDS = 3
#: A pattern counts if this share of its identifiers is personal, and this many different ones are seeds.
TRUST = 0.9
SEEDS = 5
#: Digits of an identifier without an at sign, at least.
DIGITS = 6

# Forms of the known kinds. Possessive quantifiers and look-behinds change no match; they keep long texts linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word without digits, then words with digits or at signs, parted by single spaces.
IN_CONTEXT = r"(?<!\S)[^\s0-9@]++\x20[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"

_SPAN = "array<struct<kind:string,start:long,end:long>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    digits = F.translate(match, " -", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


#: Every known kind with its form, a character that its texts must hold, and what a match must fulfil besides.
KINDS: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("email", EMAIL, "@", lambda match: F.lit(True)),
    ("ip", IP, ".", lambda match: F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.right(F.concat(F.lit("000"), part), F.lit(3)) <= "255"))),
    ("card", CARD, "", _is_card),
    ("phone", PHONE, "+", lambda match: F.length(_digits(match)).between(9, 15)),
]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column, block: int = 64) -> Column:
    """The sum of a non-empty array's values up to each place.

    Blocks are added up first, then blocks of blocks and once more, so a long
    array takes no more than a few short sums for each place.
    """
    def total(level: Column, start: Column, size: Column) -> Column:
        return F.aggregate(F.slice(level, start.cast("int") + 1, size.cast("int")), F.lit(0).cast("long"), lambda a, b: a + b)

    def blocks(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / block)), lambda k: total(level, k * block, F.lit(block)))

    def up_to(place: Column, levels: list[Column]) -> Column:
        """Whole blocks from the levels above, then what is left of the place's own block."""
        sums = []
        for k, level in enumerate(levels):
            at = F.floor(place / block ** k)
            begun = at - at % block if k + 1 < len(levels) else F.lit(0)
            sums.append(total(level, begun, at - begun + (1 if k == 0 else 0)))
        return sums[0] + sums[1] + sums[2] + sums[3]

    return _bound(values, lambda v: _bound(blocks(v), lambda b: _bound(blocks(b), lambda c: _bound(
        blocks(c), lambda d: F.transform(v, lambda _, at: up_to(at, [v, b, c, d]))))))


def _with_places(matches: Column, gaps: Column) -> Column:
    """Matches with their code point offsets, from the text between them."""
    steps = F.transform(matches, lambda _, at: (F.length(F.get(gaps, at)) + F.when(at > 0, F.length(F.get(matches, at - 1))).otherwise(0)).cast("long"))
    return F.when(F.size(matches) > 0, F.zip_with(matches, running_totals(steps), lambda match, start: F.struct(
        match.alias("text"), start.alias("start"), (start + F.length(match)).alias("end"))))


def _scan(texts: DataFrame, label: str, form: str, needs: str) -> DataFrame:
    """``texts`` with a column of all matches of a form and their places, null if there are none."""
    found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
    matched = texts.withColumn("_matches", F.when(F.col("text").contains(needs), found) if needs else found)
    parted = matched.withColumn("_gaps", F.when(F.size("_matches") > 0, F.split("text", form, -1)))
    return parted.withColumn(label, _with_places(F.col("_matches"), F.col("_gaps"))).drop("_matches", "_gaps")


def _holds_known(text: Column) -> Column:
    """Whether a piece of text holds anything of a known kind."""
    checks = [F.exists(F.regexp_extract_all(text, F.lit(form), F.lit(0)), accept) for _, form, _, accept in KINDS]
    return checks[0] | checks[1] | checks[2] | checks[3]


def scan_texts(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """One stored row per text: row, doc, the spans of known kinds, and all identifiers in context."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for kind, form, needs, _ in KINDS:
        rows = _scan(rows, kind, form, needs)
    rows = _scan(rows, "identifiers", IN_CONTEXT, "")
    spans = [F.coalesce(F.transform(F.filter(kind, lambda m: accept(m["text"])), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))), F.array().cast(_SPAN)) for kind, _, _, accept in KINDS]
    scanned = rows.select("row", "doc", F.concat(*spans).alias("known"), "identifiers")
    path = scratch_path(docs.sparkSession, "scanned")
    scanned.write.parquet(path)
    return docs.sparkSession.read.schema(scanned.schema).parquet(path)


def identifiers_in_context(scanned: DataFrame) -> DataFrame:
    """One row per identifier: row, pattern, value, start, end and whether it holds something known."""
    every = scanned.where("identifiers is not null").select("row", F.explode("identifiers").alias("m"))
    word = F.substring_index("m.text", " ", 1)
    raw = F.substr("m.text", F.length(word) + 2)
    begun = every.select("row", F.lower(word).alias("word"), F.col("m.end").alias("to"), F.regexp_replace(raw, r"^[^\p{L}\p{N}+(]++", "").alias("tail"))
    value = begun.select("row", "word", (F.col("to") - F.length("tail")).alias("start"), F.regexp_replace("tail", r"(?<![^\p{L}\p{N})])[^\p{L}\p{N})]++$", "").alias("value"))
    real = value.where((F.length(_digits(F.col("value"))) >= DIGITS) | F.col("value").contains("@"))
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{N}+", "9"), r"\p{L}+", "a")
    return real.select("row", F.concat_ws(" ", "word", shape).alias("pattern"), "value", "start",
                       (F.col("start") + F.length("value")).alias("end"), _holds_known(F.col("value")).alias("seed"))


def trusted_patterns(identifiers: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, seeds: int = SEEDS) -> DataFrame:
    """Patterns whose identifiers are personal, by spreading trust from the seeds over patterns and identifiers."""
    spark = identifiers.sparkSession
    links = identifiers.groupBy("pattern", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed"))
    path = scratch_path(spark, "links")
    links.write.parquet(path)
    links = spark.read.schema(links.schema).parquet(path)
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count(F.when(F.col("seed"), 1)).alias("seeds"))
        path = scratch_path(spark, "patterns")
        patterns.where(F.col("seeds") >= seeds).write.parquet(path)
        patterns = spark.read.schema("pattern string, trust double, seeds long").parquet(path)
        # An identifier is as personal as the best pattern in which it stands.
        inherited = links.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("inherited"))
        scored = links.join(inherited, "value", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("inherited", F.lit(0.0))))
    return patterns.where(F.col("trust") >= trust).select("pattern")


def find_personal_data(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text with the spans of its personal data: doc, and spans of kind, start and end.

    Spans are code point offsets, end excluded; those of known kinds come
    first, by kind and place, then those of kind ``context``. The latter hold
    nothing of a known kind. Null and empty texts have no spans. Repeated rows
    are read each for itself, and only the two named columns are used.
    """
    scanned = scan_texts(docs, doc, text)
    identifiers = identifiers_in_context(scanned)
    path = scratch_path(docs.sparkSession, "identifiers")
    identifiers.write.parquet(path)
    identifiers = docs.sparkSession.read.schema(identifiers.schema).parquet(path)
    new = identifiers.where(~F.col("seed")).join(trusted_patterns(identifiers), "pattern", "left_semi")
    span = F.struct(F.lit("context").alias("kind"), "start", "end")
    extra = new.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("extra"))
    joined = scanned.select("row", "doc", "known").join(extra, "row", "left")
    return joined.select(F.col("doc").alias(doc), F.concat("known", F.coalesce("extra", F.array().cast(_SPAN))).alias("spans"))
