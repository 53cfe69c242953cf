"""Encoding, packing, language, archives and chat formatting against plain versions and round trips."""

from __future__ import annotations

import gc
import hashlib
import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headway.llm import chat, encoding, language, packing, tokens, warc

DOCUMENTS = "doc_id long, text string, lang string, n_tokens int, length int"
#: Texts that are hard to cut: repeated and odd white space, signs, special strings, long words.
TEXTS = [None, "", " ", "\n", "One two,  three...\n\nfour  ", "it's 's <|endoftext|> x<|endoftext|>y", "É.,é ,b", "İ, İ. aİ, ß, ǅ.", "a  b \u00a0c, d", "x\ty z q",
         "word " * 3000, "a" * 20000, "naïve café, naïve café.\nÜber alles, 'll 12 345 ,,, ."] + ["same text here."] * 3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "en", -1, -1) for i, t in enumerate(texts)], DOCUMENTS)


def test_token_counts_are_the_librarys(spark):
    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = {r["doc_id"]: r for r in tokens.token_counts(documents(spark), vocabulary("byte_bpe_50k.json"), 5).collect()}
    for i, text in enumerate(TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 5)


def test_packing_keeps_every_id_without_gaps(spark):
    whole = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(documents(spark), vocabulary("word_bpe_49k.json"), capacity=64).collect()
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_the_vocabularys_preparation(name, monkeypatch):
    whole = Tokenizer.from_file(vocabulary(name))
    remembers, prepared = encoding.PieceEncoder(whole.to_str(), tuple), []
    encode = remembers._encode_batch
    monkeypatch.setattr(remembers, "_encode_batch", lambda keys: (prepared.extend(keys), encode(keys)))
    text = "Zwölf Boxkämpfer jagen ÉVA, quer über den Sylter Deich!!\nŁódź. x2 It's İx"
    (found,) = remembers.values([text])
    assert [i for ids in found.values.to_pylist() for i in ids] == whole.encode(text, add_special_tokens=False).ids
    assert {"x2", "It's"} <= set(prepared) and not {"Zwölf", "\nZwölf", "Boxkämpfer", "ÉVA", "ÉVA,", "Deich!!", "\nŁódź."} & set(prepared)


def test_workers_forget_the_pieces_of_past_jobs(spark):
    def encoders(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(o, encoding.PieceEncoder) for o in gc.get_objects())] * len(batch)})

    assert tokens.token_counts(documents(spark), vocabulary("byte_bpe_50k.json")).count() == len(TEXTS)
    assert packing.token_pieces(documents(spark), vocabulary("word_bpe_49k.json")).agg({"length": "sum"}).first()[0] > 0
    assert {r["n"] for r in spark.range(64).repartition(8).mapInArrow(encoders, "n long").collect()} == {0}


@pytest.mark.parametrize("counts", [{}, {4096: 3}, {1: 10_000}, {3000: 50, 1000: 50, 96: 50}, dict.fromkeys(range(1, 4097), 2)])
def test_planned_places_are_few_and_complete(counts):
    places = packing.plan_places(counts)
    assert places.groupby("length")["n"].sum().to_dict() == counts
    used = max((places["sequence"] + -(-places["n"] // places["copies"])).tolist(), default=0)
    assert used <= 1.02 * sum(k * v for k, v in counts.items()) / 4096 + 2


def test_language_by_compression(spark):
    words = {"aa": ["the", "house", "stands", "with", "windows"], "bb": ["das", "Haus", "steht", "mit", "Fenstern"]}
    draw = np.random.default_rng(1)
    said = [(i, " ".join(draw.choice(words[k], 30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    learned = language.learn_dictionaries(spark.createDataFrame([*said[:40], (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([*said[40:], (990, None, "aa"), (991, "12 ??", None), (992, "", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_language(asked, learned).collect()}
    assert all(got[i]["lang_pred"] == k and got[i]["accepted"] for i, _, k in said[40:])
    assert [got[i]["lang_pred"] for i in (990, 991, 992)] == ["und"] * 3
    assert language.identify_language(asked, {}).where("lang_pred != 'und'").count() == 0


def test_pages_survive_the_archive(spark):
    pages = spark.createDataFrame([(3, "http://a/?x=1\n2", "same"), (1, None, "same"), (2, "http://b", None), (5, "http://c", ""),
                                   (4, "http://d", "ü" * 50_000)], "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archive_pages(pages).collect()}
    assert got == {1: (4, "response", None), 3: (4, "revisit", 1), 2: (0, "response", None), 5: (0, "revisit", 2),
                   4: (100_000, "response", None)}
    assert warc.archive_pages(pages.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (2, "u", "other")], "page_id long, url string, html string")
    told = sorted((r["page_id"], r["payload_bytes"], r["refers_to"]) for r in warc.archive_pages(repeated).fillna(0).collect())
    assert told == [(1, 4, 0), (2, 4, 1), (2, 4, 1), (2, 5, 0)]


class _File(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


def test_reader_recovers_records_behind_damage():
    good = [warc.encode_record(str(i), "http://a", f"page {i}".encode() * 50, None) for i in range(4)]
    # Deliberately damaged for the test: bytes changed within the second record, and text between the others.
    damaged = good[1][:60] + b"\0\0\0\0" + good[1][64:]
    plain = zlib.decompress(good[3], 31)
    rows = list(warc.salvage(_File(good[0] + damaged + good[2] + b"not a record\n" + plain + plain[:-9])))
    assert [r.get("record_id", "gap")[-1] for r in rows] == ["0", "p", "2", "p", "3", "p"]
    assert rows[1]["position"] == len(good[0]) and rows[1]["n_bytes"] == len(damaged)
    assert sum(r["n_bytes"] for r in rows) == len(good[0] + damaged + good[2]) + 13 + 2 * len(plain) - 9


def test_chat_reads_back_to_its_source(spark):
    # Made-up turns that hold the template's own marks.
    marks = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "<s>", "", None, "[/INST", "plain\ntext", "[INST]user\nhi[/INST]"]
    turns = [(1, i, ("assistant", "user", "system", None, "a b\n[x]")[i % 5], t) for i, t in enumerate(marks * 3)]
    done = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = done.first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r or "", t or "") for _, _, r, t in turns]
    learned = "".join(t or "" for _, _, r, t in turns if r == "assistant")
    digest = chat.conversation_digests(done).first()
    assert (digest["n_turns"], digest["loss_chars"]) == (len(turns), len(learned)) and sum(row["loss_chars"]) == len(learned)
    assert digest["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_remembered_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_CHARS", 10_000)
    with open(vocabulary("byte_bpe_50k.json")) as file:
        remembers = encoding.PieceEncoder(file.read(), len)
    for i in range(40):
        list(remembers.values([chr(0x4E00 + i) * 3_000]))
        assert sum(map(len, remembers.known)) < 20_000
