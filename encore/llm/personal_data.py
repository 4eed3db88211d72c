"""Personal data in texts: fixed patterns, and identifiers that are learnt from the words around known ones.

Addresses, card and phone numbers that fixed patterns find are the seeds, and so are secrets (keys, tokens and
passwords) that are assigned to a name that says so.  The words around them, together with the shape or the broad class of the identifier, become patterns; patterns that mostly surround known identifiers vouch for the other
tokens they surround, which in turn vouch for more patterns.  The graph of patterns and tokens is scored round by
round with joins and sums.  All calculations are DataFrame columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import sized, staged
from encore.llm.text_columns import ascii_lower, let

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
OTHER = "other"
# Characters that stand for a blank, dash or dot inside an identifier, so that each pattern is one run of a
# character class and no text, however long, makes the matcher recurse or retry.
INNER = "\ue000"
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@0-9]*+[@0-9][^\x20\x09-\x0D]*+"
# A blank between the short groups of digits of one number, as in (555) 123 4567.
IN_NUMBER = r"(?<=(?<![0-9])[0-9]{1,4}\)?) (?=\(?[0-9]{2,4}(?![0-9]))"
# The last run of 16 characters or more that a key may have, with what follows it in a token.
OPAQUE = r"(?<![A-Za-z0-9_+/-])([A-Za-z0-9_+/-]{16,}+=*+)[^A-Za-z0-9_]*+$"
# Names that a secret is assigned to, as in api_key = "..." or token: ...
SECRET_NAME = r"(?i)(token|secret|password|passwd|pwd|key)[\"'`]?\s*[=:]>?\s*[\"'`]?$"
FEW_TEXTS = 100_000
LOCAL, LABEL = "A-Za-z0-9_%+-", "A-Za-z0-9-"


def found_spans(text: Column) -> Column:
    """The identifiers that the fixed patterns find, as an array of ``(start, kind, end)`` in characters, by start.

    Matches of one kind don't overlap.  A match that fails its check (parts of an ip address up to 255, card
    numbers of 14 to 19 digits with a right check digit, phone numbers of 10 to 15 digits) is dropped.
    """
    text = F.translate(F.coalesce(text, F.lit("")), INNER, "?")
    joined = F.regexp_replace(text, f"(?<=[{LABEL}])\\.(?=[{LABEL}])", INNER)
    email = _matches(joined, "email", f"(?:(?<![{LOCAL}.{INNER}])|\\G)[{LOCAL}.{INNER}]++@[{LABEL}]++{INNER}[{LABEL}{INNER}]++")
    digits = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", INNER)
    card = F.filter(_matches(digits, "card", f"[0-9][0-9{INNER}]++"), lambda m: _is_card(m["match"]))
    ip = F.filter(_matches(text, "ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), lambda m: F.forall(
        F.split(m["match"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(m["match"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    phone = F.filter(_matches(text, "phone", r"\+[0-9][ ().0-9-]+[0-9]"), lambda m: _digits(m["match"]).between(10, 15))
    number, at = text.rlike("[0-9]"), text.contains("@")
    none = F.array().cast("array<struct<start:int,kind:string,end:int,match:string,gap:string,after:string>>")
    every = F.concat(F.when(at, email).otherwise(none), F.when(number, F.concat(ip, card, phone)).otherwise(none))
    return in_order(F.transform(every, lambda m: F.struct(m["start"], m["kind"], m["end"])))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches with their places: what lies between them tells where each one starts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def placed(pieces: Column, starts: Column) -> Column:
        rows = F.transform(pieces, lambda x, i: F.struct(
            (F.get(starts, i) + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
            (F.get(starts, i) + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("match"),
            F.right(x["gap"], F.lit(40)).alias("gap"), F.left(F.get(pieces, i + 1)["gap"], F.lit(40)).alias("after")))
        return F.filter(rows, lambda m: m["match"].isNotNull())

    none = F.array().cast("array<struct<start:int,kind:string,end:int,match:string,gap:string,after:string>>")
    size = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))
    return F.when(F.size(found) == 0, none).otherwise(
        let(pieces, lambda p: let(_sums_before(F.transform(p, size)), lambda starts: placed(p, starts))))


def _sums_before(numbers: Column, block: int = 128) -> Column:
    """For each number, the sum of those before it: that of the blocks before, and of the rest one by one."""
    add = lambda values: F.aggregate(values, F.lit(0), lambda s, x: s + x)

    def sums(n: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(n) / block).cast("int")), lambda b: add(F.slice(n, b * block + 1, block)))
        before = lambda blocks: F.transform(blocks, lambda _, b: add(F.slice(blocks, F.lit(1), b)))
        place = lambda i: (i - i % block).cast("int")
        return let(let(blocks, before), lambda starts: F.transform(n, lambda _, i: F.get(
            starts, F.floor(i / block).cast("int")) + add(F.slice(n, place(i) + 1, i % block))))

    return let(numbers, sums)


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _digits(text: Column) -> Column:
    return F.length(_only_digits(text))


def _is_card(match: Column) -> Column:
    """14 to 19 digits whose check digit is right: every second digit from the right counts double, by digit sum."""
    digits = F.split(F.reverse(_only_digits(match)), "")
    values = F.transform(digits, lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    total = F.aggregate(values, F.lit(0), lambda s, v: s + F.when(v > 9, v - 9).otherwise(v))
    return F.when(_digits(match).between(14, 19), total % 10 == 0).otherwise(False)


def in_order(spans: Column) -> Column:
    """By start, then kind as listed in KINDS, secrets last."""
    rank = lambda kind: F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), kind)
    rows = F.array_sort(F.transform(spans, lambda m: F.struct(m["start"], rank(m["kind"]).alias("rank"), m["end"], m["kind"])))
    return F.transform(rows, lambda m: F.struct(m["start"], m["kind"], m["end"]))


def with_spans(docs: DataFrame, text_column: str = "text", name: str = "pii", rounds: int = 3, trust: float = 0.75,
               support: int = 3) -> DataFrame:
    """``docs`` with a struct ``name`` of two span arrays: ``fixed`` as in :func:`found_spans`, and ``learnt`` ones.

    Candidates are the tokens with a digit or an ``@``; a number in groups is one token.  A candidate's patterns are
    the word before it with its shape, and, for a number of 7 to 15 digits or a token with an ``@``, that word with
    this class, alone and with the word after it.  So other forms of an identifier are learnt from its context.  The score of a pattern for a kind is the share of the different tokens it surrounds that are of this
    kind, with one unknown token added, and patterns of fewer than ``support`` tokens have none.  A token that no
    fixed pattern found scores as its best pattern; a number that failed the card check is known to be something else.  After ``rounds`` rounds, candidates with a pattern of a score
    of ``trust`` or more are learnt, unless they touch a fixed span.  A null text has no spans.

    A token that ends in a long run of letters and digits may be a secret.  Its one pattern is the word before the
    run, and runs assigned to a name like ``token`` or ``api_key`` are known secrets, which ``learnt`` lists too.
    """
    text = F.col(text_column)
    rows = docs.withColumn("fixed_", found_spans(text)).withColumn("key_", F.xxhash64(text))
    held = rows.where(text.rlike("[0-9@]")).select("key_", "fixed_", _matches(
        F.regexp_replace(F.translate(text, INNER, "?"), IN_NUMBER, INNER), "", TOKEN).alias("found"))
    held = held.dropDuplicates(["key_"]).select("key_", "fixed_", F.explode("found").alias("t"))
    meets = F.filter("fixed_", lambda m: (m["start"] < F.col("t.end")) & (m["end"] > F.col("t.start")))
    core = F.regexp_replace("t.match", r"^[^\w+@]++|(?<![^\w@])[^\w@]++$", "")
    spaced = lambda gap: F.trim(F.translate(gap, "\t\n\x0b\f\r", "     "))
    word = lambda gap, at: ascii_lower(F.regexp_replace(F.element_at(F.split(spaced(gap), " "), at), r"\W+", ""))
    before, after = word("t.gap", -1), F.coalesce(word("t.after", 1), F.lit(""))
    broad = F.when(before != "", _class(core))
    tail = F.when(~F.col("t.match").contains("@"), F.regexp_extract("t.match", OPAQUE, 0))
    run = F.regexp_extract(tail, OPAQUE, 1)
    opaque = F.coalesce(run.rlike("[0-9]") & run.rlike("[A-Za-z]"), F.lit(False))
    lead = F.right(F.concat("t.gap", F.left("t.match", F.length("t.match") - F.length(tail))), F.lit(40))
    held = held.select("*", F.when(opaque, F.struct(
        run.alias("run"), (F.col("t.end") - F.length(tail)).alias("start"), lead.alias("lead"))).alias("s"))
    start = F.coalesce("s.start", "t.start")
    end = F.coalesce(F.col("s.start") + F.length("s.run"), "t.end")
    named = ascii_lower(F.regexp_extract("s.lead", r"(\w+)\W*$", 1))
    refused = F.when(_digits(core).between(14, 19) & ~core.rlike(f"[^0-9{INNER}-]"), OTHER)
    edges = staged(held.select(
        "key_", start.alias("start"), end.alias("end"), F.xxhash64(F.coalesce("s.run", core)).alias("token"),
        F.coalesce(F.when(F.col("s.lead").rlike(SECRET_NAME), SECRET), F.get(meets, F.lit(0))["kind"], refused).alias("seed"),
        F.explode(F.when(F.col("s").isNotNull(), F.array(F.xxhash64(named, F.lit(SECRET)))).otherwise(F.array_compact(F.array(
            F.xxhash64(before, _shape(core)), F.when(broad.isNotNull(), F.xxhash64(before, broad, F.lit(1))),
            F.when(broad.isNotNull() & (after != ""), F.xxhash64(before, broad, after, F.lit(2))))))).alias("pattern")), "candidates")

    graph = staged(edges.groupBy("pattern", "token").agg(F.max("seed").alias("seed")), "graph")
    sizes = staged(graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support), "patterns")
    seeds = graph.where(F.col("seed") != OTHER).select("token", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    scores = seeds.distinct()
    for _ in range(rounds):
        patterns = graph.join(scores, "token").groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
        patterns = staged(patterns.join(sizes, "pattern").select(
            "pattern", "kind", (F.col("score") / (F.col("n") + 1)).alias("score")), "scores")
        told = graph.where("seed is null").join(patterns, "pattern").groupBy("token", "kind").agg(F.max("score").alias("score"))
        scores = told.unionByName(seeds).groupBy("token", "kind").agg(F.max("score").alias("score"))
    trusted = patterns.where(F.col("score") >= trust).groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
    learnt = edges.where("seed is null").join(trusted, "pattern").groupBy("key_", "start", "end").agg(F.max("best").alias("best"))
    secrets = edges.where(F.col("seed") == SECRET).select("key_", "start", F.lit(SECRET).alias("kind"), "end")
    learnt = learnt.select("key_", "start", "best.kind", "end").unionByName(secrets).groupBy("key_").agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("learnt_"))
    rows = rows.join(sized(staged(learnt, "learnt"), FEW_TEXTS), "key_", "left")
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        F.col("fixed_").alias("fixed"), in_order(F.coalesce("learnt_", none)).alias("learnt")).alias(name))


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``[email]``."""
    rows = with_spans(docs, text_column, "pii_")
    text, spans = F.col(text_column), in_order(F.concat("pii_.fixed", "pii_.learnt"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    add = lambda s, m: F.when(m["start"] < s["end"], F.struct(F.greatest(s["end"], m["end"]).alias("end"), s["out"].alias("out"))).otherwise(
        F.struct(m["end"].alias("end"), F.concat(s["out"], F.array(
            F.substring(text, s["end"] + 1, m["start"] - s["end"]), F.concat(F.lit("["), m["kind"], F.lit("]")))).alias("out")))
    masked = F.aggregate(spans, start, add, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["end"] + 1, F.length(text))))
    return rows.withColumn(text_column, F.when(F.size(spans) > 0, masked).otherwise(text)).drop("pii_")


def _shape(token: Column) -> Column:
    """Letters as one ``a`` a run, short numbers as one ``9``, and longer numbers as their number of digits."""
    short = F.regexp_replace(F.regexp_replace(token, r"[^\W\d_]+", "a"), "(?<![0-9])[0-9]{1,3}(?![0-9])", "9")
    return F.translate(short, "012345678", "999999999")


def _class(token: Column) -> Column:
    """What kind of identifier a token may be, in whatever form: one with an ``@``, or a number of 7 to 15 digits."""
    number = _digits(token).between(7, 15) & ~token.rlike(f"[^0-9+()./{INNER}-]") & ~token.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    return F.when(token.contains("@"), "@").when(number, "number")
