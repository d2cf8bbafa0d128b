"""Rules, scores, archives, pieces and packing. All texts and pages are made up."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from rankfolio.llm import pieces, queries, toxic_passages
from rankfolio.llm.host_rules import apply_rules
from rankfolio.llm.packing import pack_documents
from rankfolio.llm.quality_model import score_quality
from rankfolio.llm.warc import archive_pages, register

DOCS = "doc_id long, text string, source string, host string"


def test_rule_measures(spark):
    texts = [None, "", "a b c a b c", "x " * 60, "one\ntwo\none\n\n \none", "é# $w |", " ".join(map(str, range(80)))]
    got = {r.doc_id: r for r in apply_rules(spark.createDataFrame(
        [(i, t, None if i % 2 else "s", "h") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                      len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert apply_rules(spark.createDataFrame([], DOCS)).collect() == []


def test_classifiers_on_held_out_rows(spark):
    rng = np.random.default_rng(5)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [(-1, None, None, "h"), (-2, "", None, "h")], []
    for i in range(600):
        text = list(rng.choice(words, 80))
        if i % 4 == 0:
            text[20:23] = ["Vileword", "vilewords", "vileword!"]
        rows.append((i, " ".join(text), "s", "h"))
        labels.append((i, int(i % 4 == 0), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    for scored in (toxic_passages.score_toxicity(docs, known), score_quality(docs, known)):
        got = scored.collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        held = [r for r in got if r.held_out and r.doc_id >= 0]
        assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.9


def test_segments_are_the_maximal_ones():
    assert toxic_passages.segments(np.array([2.0, 2.0, 1.0]), np.array([0, 2, 50]), -0.5) == [(0, 2, 3.5), (50, 50, 1.0)]


def test_archived_pages_come_back(spark):
    long = "<p>é</p>" * 20
    pages = [(3, "u", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "\r\n\r\n")]
    got = {r.page_id: tuple(r)[1:] for r in archive_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        revisit = page == 3
        assert got[page] == (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response",
                             1 if revisit else None)


def test_plain_archives_can_be_read(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    with open(os.path.join(scratch, "a.warc"), "wb") as f:
        f.write(record % b"warcinfo" + record % b"resource")
    register(spark)
    wanted = spark.read.format("warc").load(scratch).where("record_type = 'resource'")
    assert [bytes(r.payload) for r in wanted.collect()] == [b"body"]
    assert spark.read.format("warc").load(scratch).count() == 2


def test_packing_keeps_words_room_and_conflicts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w%d" % (i % 40)] * int(rng.integers(0, 60))), ["hot", "a", "b", None][i % 4], "h")
            for i in range(400)] + [(900, "long " * 130, "a", "h"), (901, None, None, "h")]
    got = pack_documents(spark.createDataFrame(rows, DOCS), capacity=50, shard_pieces=200).collect()
    texts = {i: t or "" for i, t, _, _ in rows}
    held, words = {}, Counter()
    for r in got:
        words[r.doc_id] += r.n_words
        if r.sequence_id is not None:
            held.setdefault(r.sequence_id, []).append(r)
    assert all(words[i] == len(t.split()) for i, t in texts.items())
    for inside in held.values():
        assert sum(r.n_words for r in inside) <= 50
        assert len({texts[r.doc_id] for r in inside}) == len(inside)


def test_best_segmentations_against_all(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = pieces.load_vocabulary(model)
    by_text = {known.pieces[i]: float(known.scores[i]) for i in known.ids}

    def all_scores(raw):
        if not raw:
            return [0.0]
        return [by_text[raw[:k]] + s for k in range(1, len(raw) + 1) if raw[:k] in by_text for s in all_scores(raw[k:])]

    texts = ["the cat", "a", "", None, " two  gaps ", "x\ny", "漢☃"]
    docs = spark.createDataFrame([(i, t, None, "h") for i, t in enumerate(texts)], DOCS)
    encoded = pieces.encode(docs, model, 4)
    for r in encoded.collect():
        if texts[r.doc_id]:
            want = sorted(all_scores((" " + texts[r.doc_id]).encode()), reverse=True)[:4]
            assert np.allclose([r.score, *[r.score - o.loss for o in r.others]], want)
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_spaces_use_the_pieces_made_for_them(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    known = pieces.load_vocabulary(file)
    ordinary = {i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
    assert ordinary <= set(known.ids.tolist())
    by_text = {bytes([int(model.id_to_piece(i)[3:5], 16)]): float(known.scores[i])
               for i in range(model.get_piece_size()) if model.is_byte(i)}
    by_text |= {model.id_to_piece(i).replace("▁", " ").encode(): float(known.scores[i]) for i in ordinary}

    def all_scores(raw):
        return [by_text[raw[:k]] + s for k in range(1, len(raw) + 1) if raw[:k] in by_text
                for s in all_scores(raw[k:])] if raw else [0.0]

    texts = ["in 2024", "a    b", "  x  2 ", "ñ ç", "   "]
    docs = spark.createDataFrame([(i, t, None, "h") for i, t in enumerate(texts)], DOCS)
    for r in pieces.encode(docs, file, 4).collect():
        assert r.pieces == model.encode(texts[r.doc_id])
        want = sorted(all_scores((" " + texts[r.doc_id]).encode()), reverse=True)[:4]
        assert np.allclose([r.score, *[r.score - o.loss for o in r.others]], want)


def test_documents_come_back_from_their_pieces(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    texts = ["in 2024", "  a    b\n\t", "", None, "漢☃ ñ", " "]
    docs = spark.createDataFrame([(i, t, None, "h") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.text_sha256 for r in queries.piece_segmentations(spark, scratch).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_five_different_segmentations_of_every_document(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    texts = ["banana", "aaaaaaaaa", "=======", "abababab"]
    docs = spark.createDataFrame([(i, t, None, "h") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    known = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in queries.piece_segmentations(spark, scratch).collect():
        found = [r.pieces, *[o.words[0].pieces for o in r.others]]
        assert len(set(map(tuple, found))) == len(found) == 5
        assert {b"".join(known.pieces[i] for i in f) for f in found} == {(" " + texts[r.doc_id]).encode()}
