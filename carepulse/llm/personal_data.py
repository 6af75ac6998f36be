"""Personal data in texts: strict formats first, then candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers that keep their formats are
always found.  Looser patterns propose further spans with high recall: card numbers whose check
digit is wrong, phone numbers without a plus sign, IP addresses with their dots in brackets, mail
addresses without a full domain.  Only candidates in a strict format are known to be real; the others
are unlabelled, not false.  Gradient-boosted trees learn from all candidates which shapes and which
words before them go with the known ones, without seeing the marks that only the strict formats ask
for.  Candidates that look alike to the trees are counted, and each look is learned with its count.  Candidates kept aside show how often data of each kind happens to be in its strict format where
it is surely real; a candidate is accepted where that share is at least half as high.

Everything is made of SQL functions and Spark's own trees.  Matches are marked by a control
character in the text, and what lies between the marks gives their places.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import bounded_broadcast
from carepulse.sources.tables import stored

KINDS = ("email", "ip", "card", "phone")
# Least of a kind's known candidates to learn from.
LEAST_KNOWN = 20
# Accepted candidates are this likely to be real, at least.
LEAST_REAL = 0.5
# Documents whose accepted candidates are broadcast rather than shuffled with the texts.
MAX_BROADCAST = 100_000
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Format(NamedTuple):
    """A pattern with its condition on the match ``x``, and a text that every match contains.

    Patterns take their runs whole, and begin only where a run begins or the last match ended,
    so that long runs of one kind of character are read once.
    """

    pattern: str
    valid: str
    has: str


def _digits(least: int, most: int) -> str:
    return f"length(regexp_replace(x, '[^0-9]', '')) between {least} and {most}"


LUHN = """aggregate(
    transform(reverse(filter(split(regexp_replace(x, '[^0-9]', ''), ''), d -> d != '')), (d, i) -> int(d) * (1 + i % 2)),
    0L, (sum, d) -> sum + d div 10 + d % 10) % 10 = 0"""

FORMATS = {
    "email": Format(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "@"),
    "ip": Format(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"x rlike r'^{_OCTET}(\.{_OCTET}){{3}}$'", "."),
    "card": Format(r"[0-9](?:[ -]?[0-9])++", f"if({_digits(14, 19)}, {LUHN}, false)", ""),
    "phone": Format(r"\+[0-9][ ().0-9-]+[0-9]", _digits(10, 15), "+"),
}
_DOT = r"(?:\.|[\[(]\.[\])]|[\[(]dot[\])]| \. | dot )"
CANDIDATES = {
    "email": Format(r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++", "true", "@"),
    "ip": Format(rf"(?:\G|(?<![0-9]))[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", "not exists(split(x, '[^0-9]+'), n -> int(concat('0', n)) > 255)", ""),
    "card": Format(r"(?:\G|(?<![0-9]))[0-9](?:[ ./_-]{0,2}[0-9])++[A-Za-z]*+", f"x rlike '[0-9]$' and {_digits(14, 19)}", ""),
    "phone": Format(r"(?:\G|(?<![0-9]))[(0-9](?:[ ()./-]{0,2}[0-9])++[A-Za-z]*+", f"x rlike '[0-9]$' and {_digits(8, 15)}", ""),
}


def _spans(found: Format, kind: str, context: int = 0) -> Column:
    """Spans (start, kind, end, before, value) of one pattern's valid matches in ``clean``, which
    has no mark of its own."""
    span = f"named_struct('start', s.at, 'kind', {KINDS.index(kind)}, 'end', s.at + length(x), 'before', s.before, 'value', x)"
    empty = "cast(array() as array<struct<start: int, kind: int, end: int, before: string, value: string>>)"
    pattern = found.pattern.replace("\\", "\\\\")
    marked = f"split(regexp_replace(clean, '{pattern}', '\\u0001$0\\u0001'), '\\u0001')"
    before = f"right(x, {context})" if context else "''"
    spans = f"""aggregate({marked}, named_struct('at', 0, 'match', false, 'before', '', 'spans', {empty}), (s, x) -> named_struct(
        'at', s.at + length(x), 'match', not s.match, 'before', if(s.match, '', {before}),
        'spans', if(s.match and {found.valid}, concat(s.spans, array({span})), s.spans)), s -> s.spans)"""
    possible = F.col("clean").contains(found.has) if found.has else F.col("clean").rlike("[0-9]")
    return F.when(possible, F.expr(spans)).otherwise(F.expr(empty))


# What the trees see of a phone number is the same with and without its country code; of mail and IP
# addresses they don't see the dots.
OWN = "if(kind = 3, regexp_replace(value, '^[0-9]{1,3}[ .-]+(?=(?:[^0-9]*[0-9]){8})', ''), value)"
FEATURES = {
    "kind": "kind",
    "digits": "length(regexp_replace(own, '[^0-9]', ''))",
    "letters": "if(kind = 1, 0, length(regexp_replace(own, '[^A-Za-z]', '')))",
    "groups": "if(kind < 2, 0, size(split(own, '[^0-9]+')))",
    "dots": "if(kind < 2, 0, length(own) - length(replace(own, '.', '')))",
    "brackets": "if(kind < 2, 0, int(own like '%(%)%'))",
    "dashes": "if(kind < 2, 0, length(own) - length(replace(own, '-', '')))",
    "slashes": "length(own) - length(replace(own, '/', ''))",
    "named": "int(lower(before) rlike '(mail|tel|phone|call|fax|card|visa|contact)[^a-z]*$')",
    "in_word": "int(before rlike '[A-Za-z0-9_=\"]$')",
}

FEATURE_COLUMNS = [f"f_{name}" for name in FEATURES]


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(features)


def _fit(candidates: DataFrame) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Trees and each kind's least probability, or nothing where no kind can be learned."""
    label = F.col("known").cast("double").alias("label")
    aside = (F.pmod(F.xxhash64("start", "row"), F.lit(3)) == 0).alias("aside")
    looks = candidates.where("known or not real").select(*FEATURE_COLUMNS, label, aside).groupBy(*FEATURE_COLUMNS, "label", "aside").agg(F.count(F.lit(1)).cast("double").alias("n"))
    looks = stored(looks, "candidate-looks")
    counts = looks.groupBy("f_kind").agg(F.sum(F.col("n") * F.col("label")).alias("known"), F.sum(F.col("n") * (1 - F.col("label"))).alias("open")).collect()
    if not any(r["known"] >= LEAST_KNOWN and r["open"] for r in counts):
        return None
    looks = _assembled(looks)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="n").fit(looks.where("not aside"))
    tried = model.transform(looks.where("aside")).select(F.col("f_kind").cast("int").alias("kind"), "label", "n", F.round(vector_to_array("probability")[1], 2).alias("p"))
    bins = tried.groupBy("kind", "p").agg(F.sum(F.col("n") * F.col("label")).alias("known"), F.sum("n").alias("n")).collect()
    least = {}
    for kind in {r["kind"] for r in bins}:
        own = sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["p"])
        known = sum(r["known"] for r in own)
        if known < LEAST_KNOWN // 4:
            continue
        strict = sum(r["known"] ** 2 / r["n"] for r in own) / known
        good = [r["known"] >= LEAST_REAL * strict * r["n"] for r in own] + [False]
        if n := good.index(False):  # halfway to the first that are too seldom known
            least[kind] = (own[n - 1]["p"] + (own[n]["p"] if n < len(own) else 0)) / 2
    return (model, least) if least else None


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans`` and ``spans``: arrays of (start, kind, end), sorted.

    Positions count code points, the end is exclusive, and ``kind`` is a place in ``KINDS``.  Base
    spans are those of the strict formats, of which no two of one kind overlap; ``spans`` has the
    trees' as well, none of which overlaps a base span.  A NULL or empty text has none.  All rows
    and columns stay as they are, but columns named like the two new ones are replaced.  Long texts
    are searched whole.  Where no kind has ``LEAST_KNOWN`` candidates in its strict format, there is
    nothing to learn from, and both arrays are equal.
    """
    given = [F.col(f"`{c}`") for c in documents.columns if c not in ("base_spans", "spans")]
    clean = F.translate(F.coalesce("text", F.lit("")), "\u0001", "\u0002").alias("clean")
    with_text = documents.select(F.struct(*given).alias("given"), clean)
    base = F.array_sort(F.concat(*(_spans(FORMATS[kind], kind) for kind in KINDS)))
    loose = F.concat(*(_spans(x, kind, 12) for kind, x in CANDIDATES.items()))
    found = with_text.select("given", base.alias("base"), loose.alias("loose"))
    real = "exists(base, b -> b.start < c.end and c.start < b.end)"
    known = "exists(base, b -> b.kind = c.kind and b.start < c.end and c.start < b.end)"
    found = found.select(
        "given",
        F.expr("transform(base, b -> named_struct('start', b.start, 'kind', b.kind, 'end', b.end))").alias("base_spans"),
        F.expr(f"transform(loose, c -> named_struct('start', c.start, 'kind', c.kind, 'end', c.end, 'before', c.before, 'value', c.value, 'real', {real}, 'known', {known}))").alias("loose"),
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    candidates = found.select("row", F.explode("loose").alias("c")).select("row", "c.*").withColumn("own", F.expr(OWN))
    features = candidates.select("*", *(F.expr(x).cast("double").alias(f"f_{name}") for name, x in FEATURES.items()))
    fitted = _fit(features)
    if fitted is None:
        return found.select("given.*", "base_spans", F.col("base_spans").alias("spans"))
    model, least = fitted
    enough = F.expr("case " + " ".join(f"when kind = {kind} then {p}" for kind, p in least.items()) + " else 2 end")
    accepted = model.transform(_assembled(features.where("not real"))).where(vector_to_array("probability")[1] >= enough)
    accepted = accepted.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    accepted = bounded_broadcast(stored(accepted, "accepted-candidates"), MAX_BROADCAST)
    spans = F.array_sort(F.concat("base_spans", F.coalesce("more", F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)"))))
    return found.join(accepted, "row", "left").select("given.*", "base_spans", spans.alias("spans"))


def redact(found: DataFrame) -> DataFrame:
    """The documents that ``find_personal_data`` was given, with a tag like ``<EMAIL>`` for each span."""
    tags = "array('<EMAIL>', '<IP>', '<CARD>', '<PHONE>')"
    text = f"""if(size(spans) = 0, text, aggregate(spans, named_struct('at', 0, 'out', ''), (s, x) -> if(x.start < s.at,
        named_struct('at', greatest(s.at, x.end), 'out', s.out),
        named_struct('at', x.end, 'out', concat(s.out, substr(text, s.at + 1, x.start - s.at), {tags}[x.kind]))), s -> concat(s.out, substr(text, s.at + 1))))"""
    return found.withColumn("text", F.expr(text)).drop("base_spans", "spans")


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform({spans}, x -> concat({kinds}[x.kind], ':', x.start, ':', x.end)), ',')")
