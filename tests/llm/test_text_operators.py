"""Operators on single texts and on labelled documents, against plain statements of what they do."""

import base64
import random
import string
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import chat_windows, fingerprints, packing, quality_ranking, secrets, token_attribution, toxicity
from orderpulse.llm.mixing import balance, land, targets
from orderpulse.llm.tokenizers import BLANKS, encode, encoding, token_count, vocabulary_file
from orderpulse.llm.word_hashes import hash_shingles, shingles_of, text_bytes

TEXTS = ["", None, "one", "a b c d e", "a b c d e f", " a\tb  c\nd e ", "é ü ß 漢字 😀 x y", "x" * 300_000, "w " * 70_000]


def test_equal_words_have_equal_shingles():
    hashes, at = shingles_of(pa.array(TEXTS))
    rows = [hashes[i:j].tolist() for i, j in zip(at[:-1], at[1:])]
    assert [len(r) for r in rows] == [0, 0, 1, 1, 2, 1, 3, 1, 69_996]
    assert rows[3] == rows[5] == rows[4][:1]
    assert len(set(rows[8])) == 1


def test_shingles_follow_words_not_batches():
    words = [f"w{i}" for i in random.Random(1).choices(range(50), k=400)]
    texts = [" ".join(words[i:i + n]) for i, n in ((0, 400), (3, 9), (3, 4), (7, 0), (100, 30))]
    together, at = shingles_of(pa.array(texts))
    for text, i, j in zip(texts, at[:-1], at[1:]):
        assert together[i:j].tolist() == shingles_of(pa.array([text]))[0].tolist()
    runs = [tuple(words[i:i + 5]) for i in range(396)]
    assert len(set(runs)) == len(set(together[:396].tolist()))
    assert text_bytes(pa.array([], pa.string()))[1].tolist() == [0]
    assert hash_shingles(np.zeros(0, np.uint64), np.zeros(1, np.int64))[1].tolist() == [0]


def test_fingerprints_merge_and_compare():
    a, b = (" ".join(f"{x}{i}" for i in range(400)) for x in "ab")
    first, second, both, again = fingerprints.sketches(pa.array([a, b, f"{a} {b}", a]))
    assert first == again and fingerprints.likeness(first, both) == 1.0
    assert fingerprints.likeness(first, second) == 0.0
    assert fingerprints.sketches(pa.array(["", None])) == ["", ""]
    assert fingerprints.likeness("", "") == 1.0 and fingerprints.likeness("", first) == 0.0


def test_merged_fingerprints_are_those_of_all_shingles():
    drawn = random.Random(3)
    # Each line's words make one shingle, so texts made of the same lines have the same shingles.
    lines = [" ".join(f"w{drawn.random()}" for _ in range(5)) for _ in range(200)]
    hashes = dict(zip(lines, fingerprints.sketches(pa.array(lines))))
    limit = int(fingerprints.KEPT * 2**32)
    for n, m in ((0, 0), (0, 1), (1, 1), (1, 2), (2, 3), (5, 90)):
        for _ in range(20):
            a, b = drawn.sample(lines, n), drawn.sample(lines, m)
            def whole(texts):
                own = sorted({hashes[t] for t in texts})
                return "".join([h for h in own if int(h, 16) < limit] or own[:1])
            assert fingerprints.merged(whole(a), whole(b)) == whole(a + b)


def test_random_strings_are_told_from_ordinary_ones():
    # Strings drawn for the test; none is a real credential.
    drawn = random.Random(3)
    keys = [base64.b64encode(drawn.randbytes(30)).decode().rstrip("=") for _ in range(200)]
    assert np.mean([secrets.randomness(k) > 0.05 for k in keys]) > 0.85
    for text in ("thisisaverylongordinarywordwithoutdigits", "0" * 40, "ab12" * 12, "2024-01-01-2024-01-02-2024"):
        assert secrets.randomness(text) < 0.05


def test_random_letters_are_told_from_words():
    # Strings drawn for the test; none is a real credential.
    drawn = random.Random(8)
    for symbols in (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase):
        keys = ["".join(drawn.choices(symbols, k=32)) for _ in range(200)]
        assert np.mean([secrets.randomness(k) > 0.05 for k in keys]) > 0.85
    for text in ("getUserAccountSettingsFromDatabase", "internationalizationframework", string.ascii_uppercase,
                 "Donaudampfschifffahrtsgesellschaft", string.ascii_letters):
        assert secrets.randomness(text) < 0.05


def test_keys_are_candidates_whatever_they_are_joined_to():
    # Made up for the test; none is a real credential.
    plain, urls, base = "q7Rk2mZx9LbT4vWc8NsY1dHf", "q7Rk2-Zx9LbT_vWc8NsY1dHf", "q7Rk2+Zx9LbT/vWc8NsY1dHf=="
    for text, key in ((f"/hooks-v1/{plain}", plain), (f"/hooks-v1/{urls}/a", urls), (f"my_key-{base}", base),
                      (f"a/b-{plain}_c/d", plain), (base, base), (f"/hooks/incoming/{plain}", plain)):
        _, others = secrets.find(text)
        assert key in [text[i:j] for i, j, *_ in others]
        for i, j, _, around in others:
            assert around == [x[:3] for x in others if x[:2] != (i, j) and x[0] <= i and j <= x[1]]


def test_known_secrets_are_found_whole_and_in_order():
    # Made up for the test; none is a real credential.
    text = 'é Api_Key: "abcd-1234" AKIA' + "Z9" * 6 + " " + "0f" * 16 + " token=short SECRET = 'x_y.z/12+='"
    known, _ = secrets.find(text)
    assert [(kind, text[a:b]) for kind, a, b in known] == [
        ("assign", 'Api_Key: "abcd-1234'), ("access", "AKIA" + "Z9" * 6), ("hex", "0f" * 16),
        ("assign", "SECRET = 'x_y.z/12+=")]
    assert secrets.find("") == ([], [])


def _targets(sizes, weights, share=1.0):
    """Split by weight, again and again, among those that can give their part."""
    out, left, free = [0.0] * len(sizes), share * sum(sizes), {i for i, w in enumerate(weights) if w > 0}
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > 3 * sizes[i]}
        for i in full or free:
            out[i] = 3.0 * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def test_targets_stop_at_what_a_source_can_give(spark):
    def found(sizes, weights, share=1.0):
        table = spark.createDataFrame(list(zip(map(str, sizes), range(len(sizes)), sizes, weights)),
                                      "source string, place bigint, size bigint, weight bigint")
        return [r["target"] for r in targets(table, share).orderBy("place").collect()]

    assert found([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    out = found([10, 100, 300], [5, 2, 1])
    assert out[0] == 30 and sum(out) == pytest.approx(410) and out[1] / out[2] == pytest.approx(2)
    assert found([], []) == [] and found([0, 10], [5, 2]) == [0.0, 10.0]
    drawn = random.Random(10)
    for share in (0.2, 1.0, 3.0, 9.0):
        sizes = [int(drawn.lognormvariate(5, 2)) for _ in range(200)] + [0, 7, 7]
        weights = [drawn.choice([0, 1, 2, 5, 900]) for _ in sizes]
        assert found(sizes, weights, share) == pytest.approx(_targets(sizes, weights, share))


def test_balancing_keeps_documents_and_words():
    drawn = random.Random(5)
    sizes = [float(drawn.choice([3, 40, 40, 500, 2000])) for _ in range(3000)]
    out = balance([0.37] * 3000, sizes, random.Random(1))
    assert sum(0 < p < 1 for p in out) <= 2
    assert sum(out) == pytest.approx(0.37 * 3000) and np.dot(out, sizes) == pytest.approx(0.37 * sum(sizes))
    done = land([0.37] * 3000, sizes, random.Random(1))
    assert set(done) == {0.0, 1.0} and abs(np.dot(done, sizes) - 0.37 * sum(sizes)) < 0.01 * sum(sizes)


def test_packing_is_tight_and_never_overlaps():
    drawn = random.Random(2)
    pieces = [min(4096, max(1, int(drawn.lognormvariate(6, 1)))) for _ in range(3000)] + [4096, 1, 512]
    placed, used = packing.pack(pieces), {}
    for size, (number, position, length) in zip(pieces, placed):
        used.setdefault(number, []).append((position, position + size, length))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] <= spans[0][2] == min(n for n in packing.LENGTHS if n >= spans[-1][1])
    assert sum(pieces) / sum(spans[0][2] for spans in used.values()) > 0.97


def test_copies_never_share_a_sequence():
    drawn = random.Random(4)
    docs = [(drawn.randint(1, 900), i) for i in range(300)]
    pieces = sorted([d for d in docs for _ in range(drawn.randint(1, 3))] + [(50, 999)] * 12, key=lambda x: x[1])
    placed = packing.pack([n for n, _ in pieces], owners=[i for _, i in pieces])
    held = [(number, i) for (number, *_), (_, i) in zip(placed, pieces)]
    assert len(set(held)) == len(held)
    assert sum(n for n, _ in pieces) / sum({number: length for number, _, length in placed}.values()) > 0.95
    # Pieces without an owner may share.
    assert len({number for number, *_ in packing.pack([50] * 10, owners=[None] * 10)}) == 1


def test_white_space_of_any_length(spark):
    vocabulary = vocabulary_file(spark)
    encoder = encoding(vocabulary.value)
    for text in ("a" + " " * 900 + "b", "a " * 3000, "\x1c" * 3000, "x" * 3000, "a" + " " * BLANKS + "b"):
        assert encode(encoder, text) == encoder.encode_ordinary(text)
    texts = [" " * 5_000_000, "\n" * 5_000_000, "a" + "\t \u2003" * 700_000 + "b", None]
    assert all(encoder.decode(encode(encoder, t)) == t for t in texts[:3])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = token_attribution.section_tokens(docs, vocabulary).groupBy("doc_id").agg(
        {"n_chars": "sum", "tokens": "sum", "doc_tokens": "max", "section": "count"}).collect()
    counts = [len(encode(encoder, t or "")) for t in texts]
    assert {r["doc_id"]: (r["sum(n_chars)"], r["sum(tokens)"], r["max(doc_tokens)"], r["count(section)"]) for r in found} == {
        i: (len(t or ""), n, n, max((t or "").count("\n"), 1)) for i, (t, n) in enumerate(zip(texts, counts))}
    assert [r[0] for r in docs.select(token_count(docs["text"], vocabulary)).collect()] == counts
    turns = docs.selectExpr("1 as conv_id", "doc_id as turn", "'assistant' as role", "text")
    windows = chat_windows.format_conversations(turns, vocabulary).orderBy("window").collect()
    assert [t[1] for w in windows for t in chat_windows.read_turns(w["text"])] == [t or "" for t in texts]


def test_a_long_list_of_digests_is_scanned_in_one_pass():
    # Digests drawn for the test; none is a real credential.
    drawn = random.Random(1)
    text = "\n".join(f"{drawn.getrandbits(256):064x}  file-{i}" for i in range(200_000))
    started = time.process_time()
    known, others = secrets.find(text)
    assert len(known) == 200_000 and not others and time.process_time() - started < 60


def test_tokens_of_sections_add_up(spark):
    encoder = encoding(vocabulary_file(spark).value)
    for text in ("one line", "a\n\nb  \n c\n", "é漢字\n😀😀 x\ny", "\n", "no end\nhere"):
        ends = np.cumsum([len(encoder.decode_single_token_bytes(t)) for t in encoder.encode_ordinary(text)])
        starts = token_attribution.line_starts(text.encode())
        for rule in token_attribution.RULES:
            counts = token_attribution.attribute(ends, starts, rule)
            assert counts.sum() == len(ends) and len(counts) == len(text.splitlines())
    # A token over bytes 2 to 7 begins in the first section and lies mostly in the second.
    assert token_attribution.attribute(np.array([2, 7]), np.array([0, 3])).tolist() == [2, 0]
    assert token_attribution.attribute(np.array([2, 7]), np.array([0, 3]), "most").tolist() == [1, 1]


def test_windows_learn_every_answer_once():
    # Turns made up for the test, with control strings and escapes in them.
    turns = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"t{i} <|im_end|>\\ <|" + "w " * (i * 7 % 60))
                                        for i in range(60)] + [("assistant", "long " * 400), ("user", "")]
    cut = chat_windows.Windows(lambda text: len(text.split()), budget=100, history=30)
    windows = [w for turn in turns for w in cut.add(*turn)] + [cut.window()]
    read, learned = [], []
    for w in windows:
        found = chat_windows.read_turns(w["text"])
        assert found[0][:2] == turns[0] and len(found) == w["repeated_turns"] + w["new_turns"]
        assert w["tokens"] <= 100 or w["new_turns"] == 1
        read += [t[:2] for t in found[w["repeated_turns"]:]]
        learned += [chat_windows.unescape(w["text"][s["start"]:s["end"]]) for s in w["loss"]]
    assert len(windows) > 3 and read == turns
    assert learned == [text for role, text in turns if role == "assistant"]


def test_long_conversations_are_cut_in_parts(spark):
    # Made-up turns; conversation 1 is long, 2 ends where a part would begin, 3 has odd numbers.
    said = {1: [("system", "be brief")] + [(("user", "assistant")[i % 2], f"turn {i} " + "word " * (i * 7 % 40))
                                            for i in range(200)],
            2: [("user", f"hello {i}") for i in range(16)]}
    rows = [(c, i, role, text) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    said[3] = [("system", "first"), ("user", "second"), ("assistant", "last")]
    rows += [(3, None, "system", "first"), (3, -4, "user", "second"), (3, 70, "assistant", "last")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    windows = chat_windows.format_conversations(table, vocabulary_file(spark), budget=300, history=80,
                                                part_size=16).orderBy("conv_id", "window").collect()
    assert len({(w["conv_id"], w["window"]) for w in windows}) == len(windows)
    for conv_id, turns in said.items():
        read, learned, own = [], [], [w for w in windows if w["conv_id"] == conv_id]
        for i, w in enumerate(own):
            found = [t[:2] for t in chat_windows.read_turns(w["text"])]
            assert w["tokens"] <= 300 and (found[0] == turns[0] or turns[0][0] != "system")
            if i and conv_id == 1:
                # What is repeated after the system turn is what stood right before.
                again = found[1:w["repeated_turns"]]
                assert again and read[-len(again):] == again
            read += found[w["repeated_turns"]:]
            learned += [w["text"][s["start"]:s["end"]] for s in w["loss"]]
        assert read == turns and learned == [text for role, text in turns if role == "assistant"]


def test_ranking_scores_held_out_texts():
    drawn = random.Random(4)
    good = [" ".join(drawn.choices(["the", "house", "green", "walks", "under", "seven"], k=60)) for _ in range(300)]
    bad = [" ".join(w + "%$#" for w in t.split()) if i % 2 else "spam " * 50 for i, t in enumerate(good[:100])]
    model = quality_ranking.fit(quality_ranking.measure(pa.array(good[:200] + bad[:60])), np.arange(260) < 200)
    scores = model.score(quality_ranking.measure(pa.array(good[200:] + bad[60:])))
    assert (scores[:100] >= quality_ranking.ACCEPTED).mean() > 0.95 and (scores[100:] < quality_ranking.ACCEPTED).all()
    empty = quality_ranking.fit(np.zeros((0, 7)), np.zeros(0, bool))
    assert empty.score(quality_ranking.measure(pa.array(["", None, "x"]))).tolist() == pytest.approx([0.7] * 3)


def test_ranking_is_fitted_to_all_pairs():
    drawn = np.random.default_rng(3)
    rows, good = drawn.random((900, 7)), np.arange(900) % 3 > 0
    rows[good, 0] = np.sqrt(rows[good, 0])
    model = quality_ranking.fit(rows, good)
    scores, scale = rows @ model.weights, rows.std(axis=0)
    missed = 1 / (1 + np.exp(scores[good][:, None] - scores[~good]))
    slope = (missed.sum(axis=1) @ rows[good] - missed.sum(axis=0) @ rows[~good]) / missed.size / scale
    assert slope == pytest.approx(1e-3 * model.weights * scale, abs=1e-5)
    assert model.threshold == pytest.approx(np.quantile(scores, 1 / 3))


def test_ranking_learns_from_every_labelled_document(spark):
    # Made-up texts: bad ones have more exclamation marks the higher their id.
    text = F.expr("concat(repeat('good word ', 2 + id % 7), repeat('!', if(id % 4 = 0, id div 3000, id % 2)))")
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    found = docs.orderBy("doc_id").toPandas()
    expected = quality_ranking.fit(quality_ranking.measure(pa.array(found["text"])), found["doc_id"].to_numpy() % 4 != 0)
    model = quality_ranking.learn(docs, labels.unionByName(labels.limit(5)))
    assert model.weights == pytest.approx(expected.weights, rel=1e-4, abs=1e-4)
    assert (model.threshold, model.spread) == pytest.approx((expected.threshold, expected.spread), rel=1e-4)


def test_severity_rises_with_insults():
    # Made-up insults; long clean texts must stay clean.
    drawn = random.Random(6)
    plain = lambda n: " ".join(f"w{drawn.randrange(3000)}" for _ in range(n))
    insults = lambda n: " ".join(drawn.choices(["Blorgish,", "zunked", "frapper!"], k=n))
    texts = [plain(80) for _ in range(800)] + [f"{plain(40)} {insults(k % 4 + 1)} {plain(40)}" for k in range(160)]
    found, at = toxicity.features(pa.array(texts))
    docs, toxic = [np.unique(found[i:j]) for i, j in zip(at[:-1], at[1:])], np.arange(960) >= 800
    model = toxicity.fit(docs, toxicity.severity_grades(docs, toxic))
    assert (np.diff(model.thresholds) > 0).all()
    asked = ["a blorgish b", "blorgish zunked frapper", plain(50), plain(20_000), None]
    one, three, clean, long, none = model.at_least(pa.array(asked)).sum(axis=1)
    assert three > one > 0.5 > max(clean, long, none)
    assert toxicity.fit([], np.zeros(0, int)).at_least(pa.array(["x"])).max() < 0.01
