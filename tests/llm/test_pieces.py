import hashlib
import random

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sluice.llm import pieces
from sluice.llm.queries import document_tokens

ODD = [None, "", " ", "   ", "a", "▁a", " a  b ", "a\x00b\n", "<s> </s> <0x0A>", "é​ 🙂🙂 ﻿", "日本語 텍스트", "x" * 3000, " " * 70, "ab " * 9000]


def made_up_texts(count):
    """Random mixtures of letters, spaces, marks and scripts."""
    choice = random.Random(5)
    letters = "   \n\t▁abcdehilnorstuTE012é́ßΩжя中文字日本한국🙂​\x00.,()<>"
    return ["".join(choice.choices(letters, k=choice.randrange(40))) for _ in range(count)]


def test_ids_and_texts_equal_those_of_the_library():
    path = pieces.vocabulary_file()
    own, library = pieces.Pieces(path), SentencePieceProcessor(model_file=path)
    for text in made_up_texts(4000) + [t for t in ODD if t]:
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids and own.decode(ids) == library.decode(ids)
    choice = random.Random(6)
    for _ in range(2000):  # bytes in any order
        ids = choice.choices(range(3, 300), k=choice.randrange(9))
        assert own.decode(ids) == library.decode(ids)


def test_small_caches_change_nothing(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_CHARACTERS", 5)
    monkeypatch.setattr(pieces, "CACHED_PAIRS", 5)
    path = pieces.vocabulary_file()
    own, library = pieces.Pieces(path), SentencePieceProcessor(model_file=path)
    text = "The same words, again and again: the same words"
    assert own.encode(text).tolist() == library.encode(text)


def test_a_process_that_decodes_remembers_no_words():
    path = pieces.vocabulary_file()
    own = pieces.loaded(path)
    ids = own.encode("words of an earlier task").tolist()
    assert own and own.pairs and own.edges
    assert [t.to_pylist() for t in pieces.decoded(path, iter([pa.array([ids, None])]))] == [["words of an earlier task", ""]]
    assert not (own or own.pairs or own.edges or own.held)


def test_whole_table(spark, scratch_dir):
    rows = [(i, t, 0) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_tokens(spark, scratch_dir).collect()}
    library = SentencePieceProcessor(model_file=pieces.vocabulary_file())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text, _ in rows:
        ids = library.encode(text or "")
        assert tuple(found[i])[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert document_tokens(spark, scratch_dir).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string").select(pieces.encode("text").alias("ids"))
    assert none.select(pieces.decode("ids")).collect() == []
