"""Tokens, packing, training order, classifiers and quotation linking on small rows made up for the tests."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import token_ids
from tillroll.llm.language import document_languages
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import document_quality, text_indicators
from tillroll.llm.quoted_replies import quoted_conversations
from tillroll.llm.token_counts import PieceAutomaton, sentencepiece_vocabulary
from tillroll.llm.token_ids import TokenizerFile
from tillroll.llm.training_order import permuted, read_records, write_training_order

ODD = ["I'll go, don't 'S", "a\x1cb c", "<|endoftext|> x<|endoftext|>y", "ΣΑΣ İ ß É× naïve ﬁ", "", None, "é ́a", "x" * 3000, "one two " * 3000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_library(tokenizer_path):
    encoder = TokenizerFile(tokenizer_path).encoder()
    for text, ids in zip(ODD, encoder.encode(ODD), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == (encoder.library.encode(text, add_special_tokens=False).ids if text else [])


def test_full_caches_keep_early_words_and_the_same_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_ids, "KEPT_RUNS", 20)
    monkeypatch.setattr(token_ids, "KEPT_PARTS", 20)
    encoder = TokenizerFile(tokenizer_path).encoder()
    encoder.runs.clear()
    encoder.parts.clear()
    texts = ["the of", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids
    assert {"the", "of"} <= encoder.runs.keys() and len(encoder.runs) <= 22


def test_packed_pieces_hold_every_id_once(spark, tokenizer_path):
    docs = spark.createDataFrame(list(enumerate(ODD * 3)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 256
    encoder = TokenizerFile(tokenizer_path).encoder()
    for i, ids in enumerate(encoder.encode(ODD * 3)):
        own = rows[rows.doc_id == i].sort_values("piece")
        ids += bytes(4)
        assert own.start.tolist() == list(range(0, len(ids) // 4, 256))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[4 * a : 4 * (a + 256)]) for a in own.start]
    assert rows.sequence_id.nunique() <= 1 + rows.length.sum() // 250


def test_shards_hold_all_sequences_in_permuted_order(spark, tokenizer_path, scratch_dir):
    for size in (1, 2, 5, 1000):
        assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))
    docs = spark.createDataFrame([(i, f"text {i} " * (i + 1)) for i in range(50)], "doc_id long, text string")
    found = write_training_order(docs, f"{scratch_dir}/out", tokenizer_path, length=16, shard_records=20).toPandas()
    assert sorted(found["slot"]) == list(range(len(found)))
    shards = [glob.glob(f"{scratch_dir}/out/shard={k}/*.txt") for k in range(found["shard"].max() + 1)]
    assert all(len(x) == 1 for x in shards)
    records = np.concatenate([read_records(open(x[0], "rb").read(), 16) for x in shards])
    encoder = TokenizerFile(tokenizer_path).encoder()
    wanted = sorted(np.frombuffer(b"".join(encoder.encode([r.text for r in docs.collect()])), "<u4").tolist())
    assert len(records) == len(found) and sorted(records[records > 0].tolist()) == wanted


def test_piece_counts_match_greedy_cutting():
    heads, tails = ["a", "ab", "abc", "x"], ["b", "bc", "c", "cab", "d", "dd"]
    counter = PieceAutomaton(heads, tails)

    def greedy(word):
        at = pieces = 0
        while at < len(word):
            size = max((len(p) for p in (tails if at else heads) if word.startswith(p, at)), default=0)
            if not size:
                return 0
            at, pieces = at + size, pieces + 1
        return pieces

    words = [""] + [a + b for a in ("a", "x", "ab", "b") for b in ("", "b", "bcab", "cabd", "ddd", "cq", "bcbcc", "cabcabca")]
    assert [counter.count(x) for x in words] == [greedy(x) for x in words]


def test_piece_counts_match_greedy_cutting_with_a_model_file(spark, data_dir):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    longest = max(map(len, pieces))

    def greedy(word):
        word, at, tokens = "▁" + word, 0, 0
        while at < len(word):
            size = next((n for n in range(longest, 0, -1) if at + n <= len(word) and word[at : at + n] in pieces), 0)
            tokens += 1 if size else len(word[at].encode())
            at += size or 1
        return tokens

    counter = PieceAutomaton(*sentencepiece_vocabulary(path))
    assert [counter.count(x) for x in ("2024", "ñ", "日本", "🜚")] == [5, 2, 3, 5]
    texts = [r["text"] or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    words = {"a▁▁b", "▁the", "x🜚y𒀀", "<0x0A>", "ꙮꙮa"}.union(*(x.split() for x in texts))
    assert {x: counter.count(x) for x in words} == {x: greedy(x) for x in words}


def test_classifiers_tell_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    quality = document_quality(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.9
    language = document_languages(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    assert language.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_replies_find_what_they_quote(spark):
    rows = [
        (1, "Where is the key?\nI need it."),
        (2, "> where is the  key?\n> I need it.\nUnder the mat."),
        (3, "> > Where is the key?\n> > I need it.\n> Under the mat.\nThanks!"),
        (4, "> Quoted from nowhere\nHello"),
        (5, None),
        (6, ""),
        (7, ">" * 5),
        (8, "> I need it.\nMe too"),
    ]
    found = quoted_conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [tuple(r)[1:4] for r in found] == [(1, 0, None), (1, 1, 1), (1, 2, 2), (4, 0, None), (5, 0, None), (6, 0, None), (7, 0, None), (1, 1, 1)]
    assert [r["text"] for r in found][1:6] == ["Under the mat.", "Thanks!", "Hello", None, ""]


def test_replies_find_what_they_quote_in_part_or_deeply(spark):
    # Made-up messages.
    rows = [
        (1, "First we paint the door.\n\nThen the windows\nand the fence.\n\nThe roof comes last."),
        (2, "> First we paint the door.\n>\n> The roof comes last.\nWhy last?"),
        (3, "> and the fence.\nWhich colour?"),
        (4, "> > > > > Then the windows\n> > > > > and the fence.\n> > > > Lost answer\nGood."),
        (5, "> The roof comes last.\n> Why last?\nIt may rain."),
        (6, ">" * 20_000 + " Why last?\nSo deep"),
        (7, "Hello\n" * 20_000),
    ]
    found = quoted_conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [r["parent_id"] for r in found] == [None, 1, 1, 1, 1, 2, None]


def test_common_lines_alone_link_no_reply(spark):
    # Made-up messages.
    rows = [
        (1, "Thanks!"),
        (2, "Hi all\nHow late?\nThanks!"),
        (3, "> How late?\n> Thanks!\nAt nine."),
        (4, "> How\n> Thanks!\nWhich one?"),
        (5, "> Thanks!\nYou're welcome."),
        (6, "The gate opens at nine every day.\nBring water."),
        (7, "The gate opens at nine every day.\nBring food."),
        (8, "> The gate opens at nine every day.\n> Bring\nGood to know."),
    ]
    found = quoted_conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [r["parent_id"] for r in found] == [None, None, 2, None, 1, None, None, 6]


def test_quality_indicators_of_a_text_ignore_its_neighbours():
    texts = ["SAME same!", "same", "", "same same ## x", None, "THE END", "THE END"]

    def indicators(rows):
        blocks = list(text_indicators(pa.array(rows, pa.string())))
        sizes = np.concatenate([n for n, _ in blocks])
        return [x.tolist() for x in np.split(np.concatenate([x for _, x in blocks]), np.cumsum(sizes)[:-1])]

    assert indicators(texts) == [indicators([x])[0] for x in texts]
    assert indicators(texts[::-1]) == indicators(texts)[::-1]
