"""Each text operator against a plain reference over small rows, odd rows included."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import jobs
from cardwatch.llm.boilerplate import without_boilerplate
from cardwatch.llm.exact_duplicates import exact_duplicates
from cardwatch.llm.language_model import score_texts
from cardwatch.llm.languages import fit_languages, language_of
from cardwatch.llm.mixing import GOLDEN, mix_sources, mixed_documents, source_targets
from cardwatch.llm.packing import pack_wide, unpack_wide
from cardwatch.llm.personal_data import find_personal_data, passes_luhn, personal_data
from cardwatch.llm.pieces import Encoder, decode_pieces, encode_pieces, load_vocabulary
from cardwatch.llm.token_files import WordTokenizer, token_file_index, write_token_files
from cardwatch.llm.vector_search import top_k
from tests.llm.conftest import ODD, SCHEMA

WORDS = r"[^\x20\x09-\x0D]+"


def token_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_of_held_out_texts(spark, root, odd, empty):
    data = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, data).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.avg(F.expr("double(lang = lang_pred)")), F.count("*")).first()
    assert right > 0.98 and n > 200
    model = fit_languages(odd)
    out = odd.select("doc_id", language_of(F.col("text"), model).alias("l")).select("doc_id", "l.*").collect()
    assert {r.doc_id: r.language for r in out} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "ru", 7: "en", 8: "und"}
    assert all(0 <= r.similarity <= 1 and r.accepted == (r.language != "und") for r in out)
    assert empty.select(language_of(F.col("text"), fit_languages(empty))).collect() == []


def test_texts_in_an_unseen_language_are_rejected(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("text", "lang").where("char_length(text) > 600")
    model = fit_languages(docs.where("lang <> 'de' and crc32(text) % 2 = 0"))
    unseen = docs.where("lang = 'de' or crc32(text) % 2 = 1").select((F.col("lang") == "de").alias("unseen"), language_of(F.col("text"), model).alias("l"))
    rejected = {r.unseen: r.share for r in unseen.groupBy("unseen").agg(F.avg(F.expr("double(not l.accepted)")).alias("share")).collect()}
    assert rejected[True] > 0.98 and rejected[False] < 0.005
    short = ["The weather was nice this morning.", "Nous avons mangé dans le jardin.", "La casa está cerca de la playa.", "Thank you very much"]
    assert all(r.l.accepted for r in spark.createDataFrame([(t,) for t in short], "text string").select(language_of(F.col("text"), model).alias("l")).collect())


def expected_exact(rows):
    groups: dict = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return sorted((i, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)


def test_exact_duplicates(spark, root, odd, empty, scratch):
    data = f"{root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()]
    out = jobs.document_exact_duplicates(spark, data).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == expected_exact(rows)
    odd.repartition(3).write.parquet(f"{scratch}/odd.parquet")
    short = lambda content: F.substring(F.sha2(content, 256), 1, 1)  # one hex digit: different texts meet
    for digest in (None, short):
        out = exact_duplicates(spark, f"{scratch}/odd.parquet", **({"digest": digest} if digest else {})).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in out) == [r[:3] for r in expected_exact([r[:2] for r in ODD])]
        assert sum(r.kept for r in out) == 6
    empty.write.parquet(f"{scratch}/empty.parquet")
    assert exact_duplicates(spark, f"{scratch}/empty.parquet").collect() == []


def test_exact_duplicates_continue_from_their_state(spark, scratch):
    path = f"{scratch}/grow.parquet"
    for i in range(2):
        spark.createDataFrame([(i, "same text"), (10 + i, f"text {i}")], "doc_id long, text string").write.mode("append").parquet(path)
        out = exact_duplicates(spark, path, f"{scratch}/state").where("doc_id = 0").first()
        assert (out.keep_id, out.group_size) == (0, i + 1)
    # A file that was copied with its old times is as new to the state as any other.
    spark.createDataFrame([(2, "same text"), (12, "text 2")], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/old")
    (old,) = glob.glob(f"{scratch}/old/*.parquet")
    os.utime(shutil.copy(old, path), (1e9, 1e9))
    out = {r.doc_id: r.group_size for r in exact_duplicates(spark, path, f"{scratch}/state").collect()}
    assert out == {0: 3, 1: 3, 2: 3, 10: 1, 11: 1, 12: 1}


def test_language_model_counts(spark, odd, empty):
    rng = random.Random(5)
    made = [(i, " ".join(rng.choice("the The cat dog\tsat on mat".split(" ")) for _ in range(rng.randint(0, 30))), i % 5 != 1) for i in range(200)]
    rows = made + [(1000 + i, t, i % 2 == 0) for i, (_, t, *_) in enumerate(ODD)]
    tokens = lambda t: [*re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    count = Counter(w for _, t, learn in rows if learn for w in tokens(t))
    total, norm = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    pairs = Counter(p for _, t, learn in rows if learn for p in zip(tokens(t), tokens(t)[1:]))
    for i, t, _ in rows:
        words, r = tokens(t), out[i]
        p = {w: (count[w] + 0.5) / norm for w in words}
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10(p[w]) for w in words), rel_tol=1e-9)
        smooth = [p[words[0]]] + [(pairs[a, b] + 1000 * p[b]) / (count[a] + 1000) if count[a] else p[b] for a, b in zip(words, words[1:])]
        assert math.isclose(r.score, sum(map(math.log10, smooth)), rel_tol=1e-9)
    assert score_texts(empty.withColumn("learn", F.lit(None).cast("boolean"))).collect() == []


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        x = rng.integers(0, 1 << 63, n, dtype=np.uint64) >> rng.integers(0, 64, n, dtype=np.uint64)
        assert (unpack_wide(pack_wide(x)) == x).all()


def by_patterns(text: str) -> list[tuple]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    found += [("card", *m.span()) for m in cards if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_personal_data(spark, odd):
    rng = random.Random(3)
    for i in range(20000):
        text = "".join(rng.choice("0123456789 .-+@ab()_%٣é" if i % 2 else "01. -+@a") for _ in range(rng.randint(0, 45)))
        assert [s for s in find_personal_data(text) if s[0] not in ("url", "account")] == by_patterns(text), text
    # Made up for the test: no real account or address.
    text = "é Pay to IBAN GB82 WEST 1234 5698 7654 32, account no. 12345678; see https://a.example/x?y=1. Not GB00 WEST."
    assert [(k, text[a:b]) for k, a, b in find_personal_data(text)] == [
        ("url", "https://a.example/x?y=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678"),
    ]
    for iban in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"):
        for after in ("", " BIC COBADEFFXXX", " 2024 EUR", " Bic", ".", " A B C D E F G H I J K L M"):
            text = f"IBAN {iban}{after}"
            assert [text[a:b] for k, a, b in find_personal_data(text) if k == "account"] == [iban], text
    assert "account" not in [k for k, *_ in find_personal_data("IBAN DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX")]
    assert odd.select(F.size(personal_data(F.col("text"))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_boilerplate_lines(spark, odd, empty):
    pages = [(i, f"Menu\n\nown line {i}\n  Menu \nfoot {i % 2}", "en", "a" if i < 20 else None) for i in range(30)]
    pages += [(100 + i, "copied page\nMenu2", "en", "a") for i in range(50)]  # one text, however often it is there
    out = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert all(out[i] == f"\nown line {i}" for i in range(30)) and out[100] == "copied page\nMenu2" and len(out) == 80
    same = without_boilerplate(odd)
    assert same.columns == odd.columns and sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))
    assert without_boilerplate(empty).collect() == []


def test_near_copies_count_as_one_page(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    page = lambda: [[word() for _ in range(12)] for _ in range(20)]
    text = lambda lines: "\n".join(["Menu", *map(" ".join, lines)])
    first, rows = page(), [(i, text(page()), "en", "a") for i in range(60)]
    for i in range(100, 150):
        copy = [list(line) for line in first]
        for _ in range(3):
            rng.choice(copy)[rng.randrange(12)] = word()
        rows.append((i, text(copy), "en", "a"))
    out = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, t, *_ in rows}


def test_mixture(spark, root, odd, empty):
    data = f"{root}/sf0.01"
    out = jobs.document_mix(spark, data).join(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in out:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert math.isclose(sum(target.values()), sum(r["size"] for r in out), rel_tol=1e-9)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sorted(jobs.document_mix(spark, data).collect()) == sorted(r[:1] + r[1:5] for r in map(tuple, out))
    rows = mix_sources(odd).collect()
    assert len(rows) == len(ODD) and all(r.taken <= 3 * r["size"] for r in rows)
    assert mix_sources(empty).collect() == [] == mixed_documents(empty).collect()
    # Documents come whole, as often as is nearest to what the mix takes of them.
    texts = {r.doc_id: r.text for r in odd.collect()}
    mixed = mixed_documents(odd.dropDuplicates(["doc_id"])).collect()
    assert mixed and all(r.text == texts[r.doc_id] and r.block == "x" for r in mixed)
    copies = Counter(r.doc_id for r in mixed)
    for r in mix_sources(odd.dropDuplicates(["doc_id"])).collect():
        assert 2 * abs(copies[r.doc_id] * r["size"] - r.taken) <= 3 * r["size"]
    nameless = spark.createDataFrame([(None, f"text {i % 2} of some words", "a") for i in range(6)], "doc_id long, text string, source string")
    assert mixed_documents(nameless).count() <= 3 * 6


def test_schedule_follows_golden_points(spark):
    # So few words that each is a block: slot i goes to the source whose share of the total holds the i-th point.
    sizes = {"a": 900, "b": 300, "c": 600}
    docs = [(i, s, " ".join(["w"] * 30)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 30))]
    out = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    target = {r.source: r.target for r in out}
    total, edges = sum(sizes.values()), np.cumsum([target[s] for s in "abc"])
    slots = sorted((slot, r.source) for r in out for p in r.pieces for slot in p.slots for _ in range(p["words"]))
    want = ["abc"[int(np.searchsorted(edges, (i + 0.5) * GOLDEN % 1 * total, side="right"))] for i in range(total)]
    assert [s for _, s in slots] == want and [i for i, _ in slots] == list(range(total))
    for begin in range(0, total, 100):  # any stretch is close to the target mix
        assert all(abs(want[begin : begin + 100].count(s) - 100 * target[s] / total) <= 3 for s in "abc")


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"a": 1000, "b": 10, "c": 100, "d": 0, None: 500}
    out = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1, 2, 3], 3).collect()
    got = {r.source: (r.weight, r.target) for r in out}
    # b, c and d are full at 3 x their size; a and the null source share the other 1280 as 1 : 2.
    want = {"a": (1, 1280 / 3), "b": (2, 30), "c": (3, 300), "d": (1, 0), None: (2, 2560 / 3)}
    assert got == {k: (w, pytest.approx(t)) for k, (w, t) in want.items()}


def test_top_k_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 40) / 8 + 0.001).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]  # ties beyond k
    odd = [(2000, None), (2020, [None] * 40), (2040, [float("nan")] * 40), (2060, [float("inf")] * 40), (2080, []), (None, [1.0])]
    monkeypatch.setattr("cardwatch.llm.vector_search.CANDIDATE_BLOCK", 150)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = [tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0).collect()]
    whole = {i: np.floor(np.array(x) * 64).astype(int) for i, x in rows} | {2080: np.zeros(40, int)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:20]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(out) == sorted(want)
    assert top_k(table.limit(0), F.lit(True)).collect() == []


def test_pieces_match_the_reference_encoder(spark, odd):
    model = sentencepiece.SentencePieceProcessor(model_file=token_file("piece_bpe_32k.model"))
    vocabulary = load_vocabulary(token_file("piece_bpe_32k.model"))
    rng = random.Random(4)
    parts = ["a", "b", "the", "in", " ", "  ", "▁", "\n", "x", "é", "日", "1", "-", "----", "😀", "\t", "er", "tion", "THE", ".", "²"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += [p * n for p in ("a", "x", "-", " ", "ab", "the") for n in (1, 63, 64, 65, 500)]
    found = Encoder(vocabulary).encode(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in found] == model.encode(texts)
    out = odd.withColumn("ids", encode_pieces(F.col("text"), vocabulary)).withColumn("back", decode_pieces(F.col("ids"), vocabulary))
    assert all(r.back == (r.text or "") for r in out.collect())


def test_a_batch_is_encoded_once_for_all_that_use_its_ids(monkeypatch):
    model = sentencepiece.SentencePieceProcessor(model_file=token_file("piece_bpe_32k.model"))
    encoder, seen = Encoder(load_vocabulary(token_file("piece_bpe_32k.model"))), []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda texts: seen.append(texts) or encode(texts))
    batches = [["one two", None, ""], ["one two", "", None], ["one", "two", "three"], []]
    for texts in batches:
        for _ in range(2):
            assert encoder.encode_column(pa.array(texts, pa.string())).to_pylist() == [model.encode(t or "") for t in texts]
    assert seen == batches[:3]


def test_token_files_come_back(spark, root, odd, empty, scratch):
    with open(token_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text")
    for name, table in {"docs": docs, "odd": odd.dropDuplicates(["doc_id"]), "empty": empty}.items():
        write_token_files(table, f"{scratch}/{name}", definition, end_id=2)
        start, want = 0, []
        for r in sorted(table.collect(), key=lambda r: r.doc_id):
            ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
            want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert sorted(map(tuple, token_file_index(spark, f"{scratch}/{name}").collect())) == want


def test_word_by_word_ids_match_the_tokenizer(monkeypatch):
    with open(token_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(6)
    # Made up for the test: contractions, marks on both sides, letters that change length, and all kinds of white space.
    parts = ["the", "THE", "Word", "é", "e\u0301", "İ", "\u0958", "ΣΑΣ", "日本", "\u0915\u093f", "1", "²", "'", "'s", "'LL", ".", ",", "?!", "$$$", '"', "-", "_", "<", "\u0338", "😀"]
    parts += [" ", "  ", "\n", *map(chr, range(33)), "\x7f", "\x85", "\xa0", "\u2003", "\u2028", "\u3000", "\ufeff"] + [" "] * 20
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(6000)] + [None, "", " "]
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    monkeypatch.setattr("cardwatch.llm.token_files.REMEMBERED", 3000)
    encoder = WordTokenizer(definition, 2)
    for at in range(0, len(texts), 1000):
        ids, sizes = encoder.encode(pa.array(texts[at : at + 1000], pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want[at : at + 1000]


def test_a_word_is_encoded_once_whatever_its_case_and_marks():
    with open(token_file("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordTokenizer(f.read(), 2)
    tokenizer, seen = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            seen.extend(word for text in texts for word in text.split())
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    for texts in (["Some words, some WORDS!", "words?!"], ["some! words", "Words,"]):
        encoder.encode(pa.array(texts))
    assert sorted(seen) == ["!", ",", "?!", "some", "words"]
