"""Source divergence and run detection against plain versions that go through every word."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from headway.llm import divergence
from headway.llm.repetition import LEAST_LENGTH, find_runs, passage_digests, repeated_passages

DOCUMENTS = "doc_id long, text string, lang string, source string, part int, runs int, value string"


def plain_divergence(rows, top_terms):
    counts, holding, kept = {}, Counter(), {}
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts.setdefault((lang, source), Counter()).update(words)
        holding.update((lang, w) for w in set(words))
    for lang, _ in counts:
        kept[lang] = [w for (own, w), n in holding.items() if own == lang and n >= 3]
    whole = {lang: sum((c for (own, _), c in counts.items() if own == lang), Counter()) for lang in kept}

    def shares(count, lang):
        total = sum(count[w] for w in kept[lang])
        return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept[lang])) for w in kept[lang]}

    out = set()
    for (lang, source), count in counts.items():
        own, usual = shares(count, lang), shares(whole[lang], lang)
        others = {s: shares(c, lang) for (a, s), c in counts.items() if a == lang and s != source}
        pairs = [(s, sum((own[w] - q[w]) ** 2 // q[w] for w in own)) for s, q in others.items()]
        terms = [(w, (own[w] - usual[w]) ** 2 // usual[w]) for w in own if count[w] and own[w] > usual[w]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
            ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("part_bytes", [10**9, 700])
def test_divergence_is_exact(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(divergence, "PART_BYTES", part_bytes)
    draw = random.Random(3)
    words = ["Élan", "élan", "The", "the", "ß", "x1y", "naïve", "東京", "A_b", "o'er", "\u2028q", "\x7fz", "𝒳"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 25))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None]))
            for _ in range(90)]
    rows += [(None, "en", "silent"), ("", "fr", "only"), ("one two", "fr", "other"), rows[0], rows[0]]
    documents = spark.createDataFrame([(i, t, a, s, 1, 1, "") for i, (t, a, s) in enumerate(rows)], DOCUMENTS)
    got = divergence.source_divergence(documents, top_terms=4).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 4) and len({tuple(r) for r in got}) == len(got)


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_words_of_all_languages_are_counted_together(spark):
    def jobs(languages):
        context, group = spark.sparkContext, f"words of {languages}"
        documents = spark.createDataFrame([(i, "one two", f"l{i % languages}", "a", 1, 1, "") for i in range(60)], DOCUMENTS)
        context.setJobGroup(group, group)
        assert divergence.word_counts(documents).count() == 2 * languages
        context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        return len(context.statusTracker().getJobIdsForGroup(group))

    assert jobs(1) == jobs(12) > 0


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(LEAST_LENGTH, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_all_runs():
    draw = random.Random(4)
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 5)):
            unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(1, 14))
            words += unit * draw.choice([1, 1, 2, 3, 4, 9]) + draw.choices("abcxyz", k=draw.randint(0, 6))
        assert find_runs([w.encode() for w in words]) == plain_runs(words)


def test_repeated_passages_of_odd_texts(spark):
    song = " ".join(["la li", "lu\u00a0lo"] * 20)
    texts = [None, "", " \n", song, f"so \t{song}\x0bend", "word " * 30_000, "one two three"]
    documents = spark.createDataFrame([(i if i else None, t, "", "", 1, 1, "") for i, t in enumerate(texts)] + [(3, song, "", "", 1, 1, "")], DOCUMENTS)
    found = repeated_passages(documents)
    collapsed = [r["collapsed"] for r in found.collect()]
    assert collapsed == ["", "", "", "la li lu\u00a0lo", "so la li lu\u00a0lo end", "word", "one two three", "la li lu\u00a0lo"]
    rows = passage_digests(found).collect()
    assert [tuple(r)[1:6] for r in rows[2:6]] == [(0, None, None, None, None), (1, 0, 60, 3, 20000), (1, 1, 60, 3, 20000), (1, 0, 30_000, 1, 30_000_000)]
    assert rows[4]["runs_sha256"] == hashlib.sha256(b"1,60,3\n").hexdigest() and rows[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[3]["collapsed_sha256"] == hashlib.sha256("la li lu\u00a0lo".encode()).hexdigest()
    assert repeated_passages(documents.limit(0)).count() == 0
