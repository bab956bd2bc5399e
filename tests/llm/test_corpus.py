"""Corpus operators against brute force and exact round trips on small made-up documents."""

import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from grantscope.llm import quality, toxicity
from grantscope.llm.decontamination import benchmark_leaks, common_subsequence
from grantscope.llm.near_duplicates import close_fingerprints, near_duplicate_groups
from grantscope.llm.packing import pack_documents, pack_lengths
from grantscope.llm.repeated_lines import without_repeated_runs
from grantscope.llm.secret_scan import base62_checksum, find_secrets, scan_documents
from grantscope.llm.surrogates import clashes, pseudonymised, replace_entities, surrogate
from grantscope.llm.token_files import pack_ids, read_documents, read_tokens, unpack_ids, write_token_files
from grantscope.llm.tokenizing import WordEncoder, tokenizer_path
from grantscope.llm.vector_search import nearest_vectors, quantised

# A repeated row, missing values, an empty and a long text, and a column whose name operators use themselves.
ROWS = [
    (1, "The quick brown fox  jumps\n \nover", "a"), (2, None, "b"), (3, "", None), (None, "no id here", "c"),
    (4, "word " * 30_000, "d"), (5, "The quick brown fox  jumps\n \nover", "e"), (5, "The quick brown fox  jumps\n \nover", "e"),
]
SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_encode_as_whole_texts_do():
    coder, plain = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    texts = ["it's  two   spaces", " lead", "trail  ", "a\n \nb", "tab\t x y", "a<|endoftext|>b", "é ñ 日本 語", " ", "a \n\n  b",
             "two   <|endoftext|>  <|endoftext|><|endoftext|> x"]
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "<|endoftext|>", "<|endof", "word", "'s", "é", "12", "<", "\t"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(500)]
    for text in texts + [" ".join(texts)]:
        whole = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == whole, text


@pytest.mark.parametrize("bits", [1, 7, 11, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64)
    packed = pack_ids(ids, bits)
    assert len(packed) == 126 * bits
    assert (unpack_ids(packed, bits, 0, 1001) == ids).all()
    assert (unpack_ids(packed, bits, 333, 50) == ids[333:383]).all()


def test_token_files_round_trip(spark, docs, nothing, scratch):
    write_token_files(docs, tokenizer_path(), f"{scratch}/tokens")
    coder, at, every = WordEncoder(tokenizer_path()), 0, []
    stored = sorted(read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == [None, 1, 2, 3, 4, 5, 5]
    texts = {(r[0], r[1]) for r in ROWS}
    for row in stored:
        text = next(t for i, t in texts if i == row.doc_id)
        assert row.start == at and bytes(row.ids) == coder.encode(text) + bytes(4)
        every += np.frombuffer(row.ids, "<u4").tolist()
        at += row.n_tokens
    assert read_tokens(spark, f"{scratch}/tokens", 5, 40).tolist() == every[5:45]
    write_token_files(nothing, tokenizer_path(), f"{scratch}/none")
    assert read_documents(spark, f"{scratch}/none").isEmpty()


def test_packing_places_every_id_once(docs, nothing):
    lengths = [random.Random(0).choice([1, 5, 100, 700, 1024, 5000]) for _ in range(500)]
    filled = {}
    for document, start, length, sequence, offset in pack_lengths(lengths, 1024):
        filled.setdefault(sequence, []).append((offset, length))
    assert sum(n for s in filled.values() for _, n in s) == sum(lengths)
    assert len(filled) == -(-sum(lengths) // 1024)
    for parts in filled.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    pieces = pack_documents(docs, tokenizer_path()).collect()
    assert {p.doc_id for p in pieces} == {r[0] for r in ROWS}
    assert all(len(p.ids) == 4 * p.length for p in pieces)
    assert pack_documents(nothing, tokenizer_path()).isEmpty()


def test_near_duplicates_equal_brute_force(spark, docs, nothing):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(120):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()

    def groups(links):
        group = {v: {v} for v in signed}
        for a, b in links:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups((r.a, r.b) for r in found) == groups(near)
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {
        (1, 1), (2, 2), (3, 2), (None, None), (4, 4), (5, 1)}
    assert near_duplicate_groups(nothing).isEmpty()


def test_repeated_runs_equal_brute_force(spark, nothing):
    rng = random.Random(2)
    lines = [f"{c} {c}" for c in "abcdef"] + ["", "x y z w"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))), "s") for i in range(40)]
    least = 6
    sequences = [text.split("\n") for _, text, _ in rows]
    size = lambda run: sum(max(1, len(line.split())) for line in run)
    seen, dropped = {}, [set() for _ in rows]
    for d, sequence in enumerate(sequences):
        for i in range(len(sequence)):
            for j in range(i + 1, len(sequence) + 1):
                run = tuple(sequence[i:j])
                if size(run) >= least and seen.setdefault(run, (d, i)) != (d, i):
                    dropped[d].update(range(i, j))
    expected = {d: "\n".join(x for i, x in enumerate(s) if i not in dropped[d]) for d, s in enumerate(sequences)}
    kept = without_repeated_runs(spark.createDataFrame(rows, SCHEMA), least)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r.doc_id: r.text for r in kept.collect()} == expected
    odd = spark.createDataFrame([(1, None, "n"), (None, "a b", "n"), (2, "", "n")], SCHEMA)
    assert {tuple(r) for r in without_repeated_runs(odd, 2).collect()} == {(1, None, "n"), (None, "a b", "n"), (2, "", "n")}
    assert without_repeated_runs(nothing).isEmpty()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=40).round(1)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 40), (303, [float("nan")] * 40), (304, [float("inf")] * 40), (None, rows[0][1])]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    matrix = np.floor(256 * np.array([np.float32(v) for _, v in rows[:301]], np.float64))
    expected = set()
    for q in range(0, 301, 50):
        scores = matrix @ matrix[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, n, i, int(-s)) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_secrets_are_found_with_their_checks(docs, nothing):
    # All credentials here are made up for the test.
    body = "a1B2" * 7 + "xy"
    good, bad = f"ghp_{body}{base62_checksum(body)}", f"ghp_{body}000000"
    text = f"İ Password: 'hunter22' token=abc {good} {bad} AKIA{'Q7' * 8} {'0af' * 8} ſecret=longenough"
    kinds = [(kind, text[a:b]) for a, b, kind in find_secrets(text)]
    assert kinds == [("assign", "Password: 'hunter22"), ("github", good), ("access", "AKIA" + "Q7" * 8), ("hex", "0af" * 8)]
    assert {len(r.secrets) for r in scan_documents(docs).collect()} == {0}
    assert scan_documents(nothing).isEmpty()


def test_surrogates_keep_format_and_distinctness(spark, docs, nothing):
    # All personal data here is made up for the test.
    key = b"test"
    text = "Mail jo.81@Mail7.example.com or JO.81@MAIL7.EXAMPLE.COM, call +1 (017) 555-7713, from 10.0.0.255, Frau Anna Schmidt paid 4111111111111111."
    new, found = replace_entities(text, key)
    assert [f["kind"] for f in found] == ["email", "email", "phone", "ip", "person", "account"]
    assert found[0]["surrogate"].lower() == found[1]["surrogate"].lower()
    assert all(new[f["start"]:f["end"]] == f["surrogate"] and f["surrogate"] not in text for f in found)
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new) and "Frau " in new
    numbers = {surrogate("phone", f"555-{n:04d}"[-8:], key) for n in range(10_000)}
    assert len(numbers) == 10_000
    rows = docs.select("doc_id", pseudonymised("text", key).alias("new")).select("doc_id", "new.*").collect()
    assert {(r.doc_id, r.text) for r in rows} == {r[:2] for r in ROWS}
    pairs = [("phone", "1", "x"), ("phone", "1", "y"), ("ip", "2", "z")]
    assert clashes(spark.createDataFrame(pairs, "kind string, surrogate string, original string")).count() == 1
    assert nothing.select(pseudonymised("text", key)).isEmpty()


@pytest.mark.parametrize("number", [
    # Made up for the test.
    "+49 30 12345678", "+33 1 42 68 53 00", "+34 612 345 678", "+493012345678", "+44 (0)20 7946 0958",
    "2125550100", "(212) 555-0100", "020 7946 0958", "030 12345678", "030/12345678", "0170 1234567", "(089) 123456-78",
    "01 42 68 53 00", "0142685300", "612 345 678", "612345678", "91 234 56 78", "912 34 56 78",
])
def test_phone_numbers_of_all_languages_are_replaced(number):
    new, found = replace_entities(f"Tel. {number}, 01.02.2023 10:30, 3.698765432", b"test")
    assert [(f["kind"], len(f["surrogate"])) for f in found] == [("phone", len(number))]
    assert number not in new and new.endswith(", 01.02.2023 10:30, 3.698765432")
    assert re.sub(r"\d", "0", new[5:5 + len(number)]) == re.sub(r"\d", "0", number)


def test_phone_numbers_end_where_other_data_begins():
    # Made up for the test.
    text = "+1 (826) 555-4081 190.137.223.204, +49 30 123456 4111 1111 1111 1111, +49 30 123456 030 654321"
    assert [f["kind"] for f in replace_entities(text, b"test")[1]] == ["phone", "ip", "phone", "account", "phone", "phone"]


def test_no_entity_keeps_its_value():
    # The people and numbers are made up for the test.
    values = [("person", n) for n in ("Anna", "Hans", "Иван", "Gisela Meier", "王伟", "דוד כהן", "Łukasz", "Nguyễn", "Li")]
    values += [("security", "123-45-6789"), ("ip", "2001:db8::1"), ("ip", "10.0.0.1"), ("email", "a@b.org"), ("phone", "612345678")]
    for n in range(300):
        key = str(n).encode()
        for kind, value in values:
            new = surrogate(kind, value, key)
            assert new != value and len(new) == len(value) or kind in ("ip", "person")
            assert all(a != b for a, b in zip(new.split(), value.split())), (new, value)
    for names in (["Anna", "Mary", "Linda"], [a + b for a in "王李张" for b in "伟芳娜"], [a + b for a in "bcd" for b in "aeiou"]):
        assert len({surrogate("person", name, b"test").lower() for name in names}) == len(names)
    assert surrogate("person", "Gisela", b"test").endswith("a")


@pytest.mark.parametrize("text, kinds", [
    # Made up for the test.
    ("My name is Jennifer Smith.", ["person"]), ("Write to Wei Zhang <wz@example.org>", ["person", "email"]),
    ("Mr 王伟", ["person"]), ("SSN 123-45-6789", ["security"]), ("from 2001:db8::ff00:42:8329 today", ["ip"]),
    ("we sold 612345678 units", []), ("at 10:30:15 std::dead::beef a::b New York City", []),
])
def test_personal_data_is_told_from_other_text(text, kinds):
    new, found = replace_entities(text, b"test")
    assert [f["kind"] for f in found] == kinds and (new != text) == bool(kinds)


def test_later_mentions_of_a_name_get_its_surrogate():
    # The people are made up for the test.
    new, found = replace_entities("Schmidt rief an. Frau Anna Schmidt kam; SCHMIDT ging, Schmidts Hund und Anna. Peter!", b"test")
    first, last = found[1]["surrogate"].split(" ")
    assert new.startswith(f"{last} rief an. Frau {first} {last} kam; {last.upper()} ging, {last}s Hund und {first}. ")
    assert len(found) == 6 and not re.search("schmidt|anna|peter", new.lower())


def test_leaks_are_found_in_clean_and_reworded_form(spark, docs, nothing):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(30)) + ".") for i in range(20)]
    filler = lambda: " ".join(word() for _ in range(100))
    rows = [(i, f"{filler()} {items[i][1].upper()} {filler()}") for i in range(10)]
    reworded = items[10][1].split()
    reworded[5::10] = ["other"] * len(reworded[5::10])
    rows += [(10, f"{filler()} {' '.join(reworded)} {filler()}")] + [(i, filler()) for i in range(11, 60)]
    benchmark = spark.createDataFrame(items + [(98, None), (99, "")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(11)}
    assert benchmark_leaks(docs, benchmark).isEmpty() and benchmark_leaks(nothing, benchmark).isEmpty()
    assert benchmark_leaks(docs, benchmark.limit(0)).isEmpty()
    asked = spark.createDataFrame([(0, items[0][1], "forty two"), (1, items[1][1], None)], "item_id long, text string, answer string")
    answered = spark.createDataFrame([(0, f"{filler()} {items[0][1]} {filler()}"), (1, f"{filler()} {items[1][1]}"),
                                      (2, f"{items[0][1]} Forty two! {filler()}")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(answered, asked).collect()} == {(1, 1), (2, 0)}
    ended = spark.createDataFrame([(0, f"{items[0][1]} Why?"), (1, f"{items[1][1]} {word()} {word()}.")], "item_id long, text string")
    unended = spark.createDataFrame([(i, f"{filler()} {items[i][1]} {filler()}") for i in range(3)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(unended, ended).collect()} == {(0, 0), (1, 1)}
    assert common_subsequence(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1])) == 2


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))
    items = [(i, text(300)) for i in range(4)]
    part = " ".join(items[3][1].split()[:150])
    rows = [(i, f"{text(90)} {items[i][1]} {text(90)}") for i in range(3)] + [(3, f"{text(90)} {part} {text(300)}")]
    rows += [(i, text(400)) for i in range(4, 40)]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(i, i, 1.0) for i in range(3)}


@pytest.mark.parametrize("module, label, least", [(toxicity, "toxic", 0.8), (quality, "quality", 0.95)])
def test_classifiers_tell_held_out_documents_apart(spark, data_root, docs, nothing, module, label, least):
    corpus, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2"
    model = module.train(corpus, labels.where(f"NOT ({held})"))
    score = getattr(module, label if label == "quality" else "toxicity")
    rows = (corpus.join(labels.where(held), "doc_id").where(f"{label} IS NOT NULL")
            .select(label, score("text", model).alias("p")).collect())
    positive, negative = ([r.p for r in rows if r[0] == wanted] for wanted in (1, 0))
    assert np.mean(np.array(positive)[:, None] > np.array(negative)) > 0.95
    assert np.mean(np.array(positive) >= 0.3) >= least
    assert all(0 <= r[0] <= 1 for r in docs.select(score("text", model)).collect())
    untaught = module.train(nothing, labels.limit(0))
    assert nothing.select(score("text", untaught)).isEmpty() and docs.select(score("text", untaught)).count() == len(ROWS)


@pytest.mark.parametrize("toxic", [lambda a, b: a and b, lambda a, b: a == b])
def test_toxicity_of_word_pairs_is_learnt(toxic):
    # In the second case neither word tells anything alone.
    rng = random.Random(6)

    def made(n):
        for _ in range(n):
            a, b = rng.random() < 0.5, rng.random() < 0.5
            words = [f"w{rng.randrange(3000)}" for _ in range(20)] + ["alpha"] * a + ["beta"] * b
            yield toxicity.term_buckets(" ".join(words)), float(toxic(a, b))

    known, unseen = list(made(3000)), list(made(600))
    model = toxicity.fit([np.array(sorted(terms)) for terms, _ in known], np.array([label for _, label in known], np.float32))
    positive, negative = ([model.score(terms) for terms, label in unseen if label == wanted] for wanted in (1, 0))
    assert np.mean(np.array(positive)[:, None] > np.array(negative)) > 0.95


def test_checksum_of_ids_is_that_of_their_bytes(docs):
    pieces = pack_documents(docs.where("doc_id = 1"), tokenizer_path()).selectExpr("ids", "crc32(ids) AS digest").collect()
    assert all(zlib.crc32(p.ids) == p.digest for p in pieces)
