"""Find personal data: fixed formats first, then what the contexts of those lead to.

Mail addresses, IP addresses, card numbers and phone numbers of fixed formats are
the seeds.  Every number or address-like word in a text is an occurrence of an
instance (its own text) in two lexical patterns: the word that leads to it, and
its shape together with the word that follows.  Spark scores the graph of patterns
and instances in rounds: a pattern is as reliable for a kind as its distinct
instances of that kind outweigh those known to be something else, and an instance
as the patterns that support it together.  A value not known yet is no evidence
by itself; it speaks against a kind as far as values of its shape are usual where
that kind is rare, and is never taken for that kind if they mostly are.  Instances that end above ``SURE`` become spans of that
kind wherever they occur.

Spans count code points, end exclusive.  Rules: a null or empty text has no
spans; occurrences that touch a seed stay the seed's; a kind that no pattern
supports gains nothing; repeated texts get equal spans; long texts are read
whole.  Input columns named like an added one are replaced.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.arrow_text import add_text_columns
from pulsekit.llm.components import written
from pulsekit.session import lookup_join
from pulsekit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern needs this many distinct instances of a kind, and this share of the evidence for and against it.
SUPPORT = 5
RELIABLE = 0.8
SURE = 0.9
# Kinds whose numbers must pass a check: others of the same shape are known to be something else.
CHECKED = (KINDS.index("ip"), KINDS.index("card"))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Occurrences that may turn out to be personal data: numbers with separators, words around an @.
NUMBER = re.compile(r"(?<![\w.])\(?[0-9](?:[ ().-]{0,2}[0-9])+(?!\w)")
ADDRESS = re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{1,255}(?!\S)")
BEFORE = re.compile(r"(\S{1,40})\s*$")
AFTER = re.compile(r"\s*(\S{1,40})")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses: the run of local characters before an @, if a domain follows."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def seed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all fixed-format personal data, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(word: str) -> str:
    """A context word, with all digits alike."""
    return re.sub(r"[0-9]", "0", word)


def shape_of_value(value: str) -> str:
    """Digits as 0 and every run of letters as one a."""
    return re.sub(r"[^\W\d_]+", "a", shape(value))


def occurrences(text: str, seeds: list[tuple[int, int, int]]) -> list[dict]:
    """Every seed and every other number or address of a text, with its patterns."""
    found = list(seeds)
    taken, i = sorted((a, b) for a, _, b in seeds), 0
    for m in sorted([*NUMBER.finditer(text), *(ADDRESS.finditer(text) if "@" in text else ())], key=re.Match.start):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            found.append((m.start(), -1, m.end()))
    out = []
    for start, kind, end in found:
        value = text[start:end]
        before, after = BEFORE.search(text[max(0, start - 50) : start]), AFTER.match(text[end : end + 50])
        led_by = f"{shape(before[1].lower()) if before else ''} {'address' if '@' in value else 'number'}"
        followed_by = f"{shape_of_value(value)} {shape(after[1].lower()) if after else ''}"
        out.append({"start": start, "kind": kind, "end": end, "instance": value, "patterns": [led_by, followed_by]})
    return out


SPANS = "array<struct<start:int,kind:int,end:int>>"


def text_key(text: str) -> bytes:
    return hashlib.md5(text.encode("utf-8", "surrogatepass")).digest()


def find_occurrences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text_key, start, kind, end, instance, patterns) of every number and address of all texts."""
    columns = "text_key binary, found array<struct<start:int,kind:int,end:int,instance:string,patterns:array<string>>>"

    def compute(texts: list[str]) -> list:
        return [list(map(text_key, texts)), [occurrences(t, seed_spans(t)) for t in texts]]

    return add_text_columns(docs, columns, compute, text_col, keep=[]).select("text_key", F.explode("found").alias("f")).select("text_key", "f.*")


def find_seeds(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add text_key and seeds, the fixed-format personal data of each text."""

    def compute(texts: list[str]) -> list:
        return [list(map(text_key, texts)), [[dict(zip(("start", "kind", "end"), s)) for s in seed_spans(t)] for t in texts]]

    return add_text_columns(docs, f"text_key binary, seeds {SPANS}", compute, text_col, keep)


def counter_evidence(edges: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shape, kind, doubt) of shapes that may be a kind, and (pattern, kind, against) from a pattern's instances.

    The doubt is the share of a shape's unknown values that follow words which
    lead to the kind more rarely than words do on average.  Shapes with a doubt
    above a half are something else, and so are values in a format whose check
    they fail.  Against a pattern speak its instances of other kinds, and its
    unknown ones by their doubt.
    """
    cells = written(
        edges.join(seeds.select("instance", "kind"), "instance", "left")
        .groupBy("pattern", "leads", F.instr("instance", "@").cast("boolean").alias("address"), "shape", "kind")
        .agg(F.count("*").alias("n")),
        "pattern-shapes",
    )
    leading, unknown = cells.filter("leads"), cells.filter("kind is null").drop("kind")
    average = leading.groupBy("address").agg(F.sum("n").alias("all")).join(
        leading.filter("kind is not null").groupBy("address", "kind").agg(F.sum("n").alias("all_own")), "address"
    )
    related = (
        leading.filter("kind is not null").groupBy("pattern", "address", "kind").agg(F.sum("n").alias("own"))
        .join(leading.groupBy("pattern").agg(F.sum("n").alias("size")), "pattern").join(F.broadcast(average), ["address", "kind"])
        .filter(F.col("own") * F.col("all") >= F.col("all_own") * F.col("size")).select("pattern", "kind")
    )
    near = unknown.filter("leads").join(related, "pattern").groupBy("shape", "kind").agg(F.sum("n").alias("near"))
    failed = cells.filter(F.col("kind").isin(*CHECKED)).select("shape", "kind").distinct()
    kinds = edges.sparkSession.range(len(KINDS)).select(F.col("id").cast("int").alias("kind"))
    possible = written(
        unknown.filter("leads").groupBy("shape").agg(F.sum("n").alias("all")).join(near, "shape")
        .join(failed, ["shape", "kind"], "left_anti")
        .select("shape", "kind", (1 - F.col("near") / F.col("all")).alias("doubt")).filter("doubt <= 0.5"),
        "possible-shapes",
    )
    others = cells.filter("kind is not null").withColumnRenamed("kind", "other").crossJoin(F.broadcast(kinds)).filter("kind <> other")
    against = (
        unknown.join(possible, "shape").select("pattern", "kind", (F.col("n") * F.col("doubt")).alias("n"))
        .unionByName(others.select("pattern", "kind", F.col("n").cast("double").alias("n")))
        .groupBy("pattern", "kind").agg(F.sum("n").alias("against"))
    )
    return possible, written(against, "counter-evidence")


def discover_instances(found: DataFrame) -> DataFrame:
    """(instance, kind) that reliable patterns lead to, from rows of (instance, kind, patterns)."""
    seeds = found.filter("kind >= 0").select("instance", "kind").distinct().withColumn("score", F.lit(1.0))
    shape = F.regexp_replace(F.regexp_replace("instance", "[0-9]", "0"), r"\p{L}+", "a")
    edges = written(
        found.select("instance", F.posexplode("patterns").alias("place", "pattern"))
        .select("instance", "pattern", (F.col("place") == 0).alias("leads")).distinct().withColumn("shape", shape),
        "pattern-graph",
    )
    possible, against = counter_evidence(edges, seeds)
    scores = seeds
    for _ in range(ROUNDS):
        own = F.col("own")
        reliable = (
            edges.join(scores, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("own"))
            .filter(own >= SUPPORT).join(against, ["pattern", "kind"], "left")
            .withColumn("trust", own / (own + F.coalesce("against", F.lit(0.0)) + 1)).filter(F.col("trust") >= RELIABLE)
        )
        supported = (
            edges.join(reliable.select("pattern", "kind", "trust"), "pattern").join(seeds.select("instance"), "instance", "left_anti")
            .join(possible, ["shape", "kind"], "left_semi").groupBy("instance", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score"))
        )
        scores = written(seeds.unionByName(supported), "instance-scores")
    best = scores.join(seeds.select("instance"), "instance", "left_anti").filter(F.col("score") >= SURE)
    return best.groupBy("instance").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add seeds and spans, arrays of (start, kind number, end) in order; spans hold the seeds too."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("text_key", "seeds", "spans")]
    found = written(find_occurrences(docs, text_col), "occurrences")
    more = written(
        found.filter("kind < 0").drop("kind").join(discover_instances(found), "instance")
        .groupBy("text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more")),
        "discovered-spans",
    )
    spans = F.array_sort(F.concat("seeds", F.coalesce("more", F.array().cast(SPANS))))
    return lookup_join(find_seeds(docs, text_col, kept), more, "text_key", "left").select(
        *[F.col(f"`{c}`") for c in kept], "seeds", spans.alias("spans")
    )


def span_text(spans: str) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of the text by its kind in angle brackets."""

    def one(text: str, listed: str) -> str:
        parts, free = [], 0
        for kind, start, end in (s.split(":") for s in listed.split(",")):
            if int(end) > free:
                parts += [text[free : max(free, int(start))], f"<{kind}>"]
                free = int(end)
        return "".join([*parts, text[free:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        # Most texts have no span; they stay in Arrow's memory as they are.
        has = pc.greater(pc.binary_length(spans), 0)
        new = map(one, texts.filter(has).to_pylist(), spans.filter(has).to_pylist())
        return pc.replace_with_mask(texts, has, pa.array(new, texts.type))

    return found.withColumn(text_col, replace(text_col, span_text("spans")))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the fixed formats, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    counts = [F.expr(f"bigint(size(filter(seeds, s -> s.kind = {k})))").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text("seeds"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
