"""The jobs that are column expressions: measures, proven cutoffs, source mix, url rules and personal data."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from encore.llm import personal_data, quality_rules, source_mix, url_filter
from .conftest import BLANK_WORDS

ODD_TEXTS = [None, "", " \n\n ", "a b", "x " * 30_000, "same line\nsame line\n other", "a b c d e f a b c d e g a b c d e", "###" * 50, "é" * 70_000]


def plain_measures(text):
    text = text or ""
    words, runs, hit = BLANK_WORDS.findall(text), {}, set()
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in runs.values():
        if len(places) > 1:
            hit.update(k for i in places for k in range(i, i + 5))
    lines = [line for line in text.split("\n") if BLANK_WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def test_measures(spark, documents):
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, words_x string")
    for df in (documents, odd):
        for r in quality_rules.measured(df).collect():
            assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == plain_measures(r.text)
    assert quality_rules.measured(odd.limit(0)).collect() == []


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 10, 500, 20_000) for k in (0, 1, 3, n // 100) if k <= n * 0.01]
    df = spark.createDataFrame(cases, "n long, k long")
    for n, k, tail in df.select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.01)).collect():
        want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log(0.99))
                   for i in range(k + 1))
        assert math.isclose(tail, want, rel_tol=1e-6)


def test_cutoffs_spare_good_texts(spark):
    # Made-up measures: in "a", one good text in 1000 has half symbols, the others a tenth; "b" has few texts.
    rows = [("a", 50 if i % 1000 == 0 else 10) for i in range(20_000)] + [("b", 10)] * 20 + [(None, 10)] * 5
    df = spark.createDataFrame(rows, "lang string, s long").select("lang", F.struct(
        *[F.col("s").alias(f"n_{x}") for x in ("symbols",)], *[F.lit(0).alias(f"n_{x}") for x in ("capitals", "dup_lines", "repeat_words")],
        *[F.lit(100).alias(x) for x in ("word_chars", "n_lines", "n_words")]).alias("m"))
    limits = quality_rules.cutoffs(df)
    found = {(r.stratum, r.rule): r.cutoff for r in limits.collect()}
    assert found[("a", "symbols")] == 0.1 and not any(k[0] != "a" for k in found)
    judged = quality_rules.judged(df, limits)
    assert judged.where("not passed").count() == 20 and judged.count() == len(rows)


def test_mix_reaches_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 6 else None, "w " * (i % 40), 1) for i in range(6000)] + [(None, "s1", "a b", 1), (9000, "empty", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, rate int")
    rates = {r.source: r for r in source_mix.source_rates(df, [5, 2, 1]).collect()}
    total = sum(r.source_size for r in rates.values())
    assert math.isclose(sum(r.target for r in rates.values()), 1.5 * total, rel_tol=1e-9)
    free = {round(r.target / weight) for (_, r), weight in zip(sorted(rates.items(), key=lambda x: (x[0] is None, x[0] or "")), [5, 2, 1] * 3)
            if r.target < 2 * r.source_size}
    assert len(free) == 1 and all(r.target <= 2 * r.source_size for r in rates.values())
    mix = source_mix.mixed(df, [5, 2, 1])
    assert mix.columns == df.columns
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w|a|b"))).alias("n")).collect()}
    assert all(abs(taken.get(s, 0) / r.target - 1) < 0.1 for s, r in rates.items() if r.target)
    assert sorted(map(str, mix.collect())) == sorted(map(str, source_mix.mixed(df, [5, 2, 1]).collect()))
    assert source_mix.mixed(df.limit(0), [1]).collect() == []


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {None: (None, "allow"), "no address": (None, "allow"), "http://A.Example.COM/en/x?q=1": ("example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com/en/", "allow"), "https://notexample.com/en/": ("com/", "allow"),
            "http://example.com?x": (None, "allow"), "http://example.com/fr": ("com/", "allow"), "x://y.com/" + "a" * 70_000: ("com/", "allow")}
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filtered(df, rules).collect()
    assert {r.url: r["filter"].rule for r in rows} == {u: v[0] for u, v in urls.items()}
    assert all(r["filter"].verdict == urls[r.url][1] for r in rows if r["filter"].rule)
    assert url_filter.filtered(df.limit(0), rules).collect() == []
    # Made-up labels: long paths with many digits are bad.
    rows = [(f"http://host{i}.org/{'9' * 30 if i % 2 else 'page'}", float(i % 2)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "url string, label double")
    out = url_filter.blocked(labelled, labelled.where(~F.col("url").contains("host1")))
    assert out.where(F.col("url").contains("host1") & ((F.col("p_block") > 0.5) != (F.col("label") == 1))).count() == 0


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    card = "4111 1111-1111 1111"
    texts = [f"write to ann.{i}@mail{i}.example.com now" for i in range(12)] + [
        f"é card {card}, ip 10.0.0.256 or 10.0.0.1.", "call +1 (555) 010-9999 or +12", "write to bob@internal now", None, "", "1 2 " * 20_000, "a@" * 20_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fixed string")
    rows = {r.doc_id: r for r in personal_data.with_spans(df).collect()}
    assert len(rows) == len(texts)
    found = {i: [(m.kind, r.text[m.start:m.end]) for m in r.pii.fixed] for i, r in rows.items()}
    assert found[3] == [("email", "ann.3@mail3.example.com")]
    assert found[12] == [("card", card), ("ip", "10.0.0.1")] and found[13] == [("phone", "+1 (555) 010-9999")]
    assert not found[15] and not found[16]
    masked = {r.doc_id: r.text for r in personal_data.redacted(df).collect()}
    assert masked[3] == "write to [email] now" and masked[12] == "é card [card], ip 10.0.0.256 or [ip]." and masked[15] is None
    assert not any(re.search("ann", t or "") for t in masked.values())
    assert personal_data.redacted(df.limit(0)).collect() == []


def test_new_forms_are_learnt_in_known_contexts(spark):
    # Numbers and addresses are made up for the test.
    known = [f"please call +1 (555) 010-{1000 + i} today" if i % 2 else f"please call +1555010{2000 + i} today" for i in range(20)]
    known += [f"write to ann{i}@mail{i}.example.com now" for i in range(20)]
    new = {"please call 555-123-4567 today": "please call [phone] today", "you may call (555) 123 4567 or wait": "you may call [phone] or wait",
           "write to bob@internal now": "write to [email] now"}
    clean = [f"order {7000000 + i} has 12 parts" for i in range(20)] + ["call 3 people", "in 2019 about 1234567 came", "write to 12 people"]
    df = spark.createDataFrame(list(enumerate([*known, *new, *clean])), "doc_id int, text string")
    masked = {r.doc_id: r.text for r in personal_data.redacted(df).collect()}
    assert [masked[i] for i in range(len(known), len(masked))] == [*new.values(), *clean]


def test_secrets_are_found_by_name_and_by_context(spark):
    # Keys and tokens are made up for the test.
    key = lambda i: f"{i:02d}ab{'0f3e' * 8}{i:02d}c"
    known = [f'é the token = "{key(i)}" here' for i in range(8)] + [f"bearer {key(i)} sent" for i in range(8)]
    new = {f"Bearer {key(50)}, then": "Bearer [secret], then", f"api_key={key(51)}": "api_key=[secret]",
           f'a | token = "{key(52)}"### b': 'a | token = "[secret]"### b'}
    clean = [f"commit {key(60 + i)} merged" for i in range(5)] + ["the token = 12 coins", "key: value", "a1" * 30_000, None, ""]
    df = spark.createDataFrame(list(enumerate([*known, *new, *clean])), "doc_id int, text string")
    masked = {r.doc_id: r.text for r in personal_data.redacted(df).collect()}
    assert [masked[i] for i in range(len(known), len(masked))] == [*new.values(), *clean]
    assert all("[secret]" in masked[i] for i in range(len(known)))
