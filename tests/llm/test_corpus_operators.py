"""Operators on whole corpora, against brute force, on rows with nulls, repeats and columns of clashing names."""

import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderpulse.llm import mixing, near_dedup, packing, secrets, token_attribution
from orderpulse.llm.components import connected
from orderpulse.llm.exact_dedup import exact_duplicates
from orderpulse.llm.tokenizers import vocabulary_file

# Columns that an operator might use for itself.
SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, kept boolean, "
          "bucket string, count int")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, edited copies, empty, null, very long and repeated rows."""
    drawn = random.Random(9)
    word = lambda: "".join(drawn.choices("abcdefgh", k=drawn.randint(2, 9)))
    texts = [" ".join(word() for _ in range(drawn.choice([1, 3, 8, 60, 200]))) for _ in range(60)]
    for base in texts[40:50]:
        for changes in (1, 2, 6, 20):
            edited = base.split()
            for _ in range(changes):
                edited[drawn.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    texts += [texts[41].replace(" ", "\n "), texts[41], texts[2] + " ", "", None, " \t", "", "long. " * 30_000]
    out = [(i, t, "en", drawn.choice(["a", "b", None]), None, 1, True, "x", 2) for i, t in enumerate(texts)]
    return out + [out[3], out[41], (None, texts[5], *out[5][2:]), (None, None, *[None] * 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_groups_match_brute_force(docs, rows):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = sorted(((r[0], min(groups[plain(r[1])])[-1], len(groups[plain(r[1])])) for r in rows), key=str)
    found = exact_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_groups_match_brute_force(docs, rows):
    shingles, at = near_dedup._shingles(pa.array([r[1] for r in rows]))
    texts = [near_dedup.weighted(shingles[i:j], {}) for i, j in zip(at[:-1], at[1:])]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if near_dedup.similarity(texts[i], texts[j]) >= near_dedup.SIMILARITY:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)
              if any(r[0] is not None for r, h in zip(rows, group) if h == g)}
    expected = sorted(((r[0], lowest.get(g), group.count(g)) for r, g in zip(rows, group)), key=str)
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["group_id"], r["group_size"]) for r in found), key=str) == expected
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_outlines_never_differ_more_than_texts(spark):
    # The same shingles in both texts; ten common ones stand twice in the first and once in the second.
    texts = [" ".join(" ".join([w] * n) for w in "abcdefghij") for n in (6, 5)]
    repeated = near_dedup._shingles(pa.array([" ".join([w] * 5) for w in "abcdefghij"]))[0]
    common = {int(b): 0.6 for b in sorted(repeated % near_dedup.FREQUENCY_BUCKETS)}
    wanted = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "text_key binary, text string")
    a, b = near_dedup.outlines(wanted, common).orderBy("text_key").collect()
    differing = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a["outline"], b["outline"]))
    assert a["weight"] - b["weight"] == pytest.approx(6) and differing <= 6


def test_chains_and_stars_become_one_group(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(100, 129), (7, 7)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_mix_reaches_targets_and_repeats_itself(docs):
    mixed = mixing.mix(docs, mixing.repeating_weights)
    found = sorted((tuple(r) for r in mixed.collect()), key=str)
    assert found == sorted((tuple(r) for r in mixing.mix(docs.repartition(5), mixing.repeating_weights).collect()), key=str)
    assert len(found) == docs.count() and all(0 <= r[4] <= 3 for r in found)
    assert mixing.repeated(docs, mixed).columns == docs.columns
    assert mixing.mix(docs.limit(0), mixing.repeating_weights).count() == 0


def test_small_sources_are_landed_beside_large_ones(spark):
    drawn = random.Random(7)
    small = [(i, "w " * drawn.randint(50, 900), f"small{i % 8}") for i in range(96)]
    large = [(i, "w", "large") for i in range(100, 101 + mixing.BLOCK)]
    docs = spark.createDataFrame(small + large, "doc_id int, text string, source string")
    mixed = mixing.mix(docs, lambda source, place: F.lit(1), share=0.5).join(docs.select("doc_id", "source"), "doc_id")
    taken = mixed.where("source != 'large'").groupBy("source").agg(
        F.sum(mixed["size"] * mixed["copies"]).alias("words"), F.first("target").alias("target")).collect()
    assert len(taken) == 8 and all(abs(r["words"] - r["target"]) < 0.01 * r["target"] for r in taken)


def test_any_number_of_sources(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "repeat('w ', 1 + int(id % 7)) as text", "concat('s', id) as source",
                                          "1 as taken_id", "2 as copies")
    mixed = mixing.mix(docs, mixing.repeating_weights)
    total = mixed.agg(F.sum("size"), F.sum("target"), F.sum(F.col("size") * F.col("copies")), F.count("*")).first()
    assert total[1] == pytest.approx(total[0]) and total[3] == 200_000
    assert mixed.where("target > 3 * source_size + 1e-6 or copies > 3").isEmpty()
    assert abs(total[2] / total[0] - 1) < 0.1
    assert mixing.repeated(docs, mixed).columns == docs.columns


def test_rows_with_one_id_are_decided_apart(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(1, "same text"), (1, "same text"), (2, "sametext"), (3, long), (4, long + " more"), (4, "something else"),
            (None, "unnamed"), (None, "unnamed"), (5, "a  b"), (5, "a b"), (6, ""), (6, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, key string")
    once = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    kept = [(1, "same text"), (3, long), (4, long + " more"), (4, "something else"), (None, "unnamed"), (5, "a  b")]
    found = sorted(((r[0], r[1]) for r in once.collect()), key=str)
    assert [r for r in found if r[1]] == sorted(kept, key=str) and [r[0] for r in found if not r[1]] == [6]
    assert once.columns == docs.columns
    # Here white space only parts words.
    apart = [(r[0], r[1] and " ".join(r[1].split())) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted((r for r in apart if r[1]), key=str) == sorted(
        [(1, "same text"), (2, "sametext"), (3, long), (4, "something else"), (None, "unnamed"), (5, "a b")], key=str)
    assert len([r for r in apart if not r[1]]) == 1


def test_packed_pieces_cover_every_document(docs, rows):
    found = packing.pack_documents(docs, mixing.word_count(docs["text"]), (64, 128)).collect()
    taken = {}
    for r in found:
        taken.setdefault(r["doc_id"], []).append((r["first_token"], r["tokens"]))
        assert (r["sequence_id"] is None) == (r["tokens"] == 0) and (r["sequence_length"] or 0) >= r["tokens"]
    for doc_id in taken:
        assert sum(n for _, n in taken[doc_id]) == sum(len((r[1] or "").split()) for r in rows if r[0] == doc_id)
    assert packing.pack_documents(docs.limit(0), mixing.word_count(docs["text"])).count() == 0


def test_scans_take_every_row(spark, docs, rows):
    assert secrets.secrets(docs).count() == len(rows)
    tokens = token_attribution.section_tokens(docs, vocabulary_file(spark))
    assert tokens.where("section = 0").count() == len(rows)
    assert tokens.where("n_chars < 0 or tokens < 0").count() == 0


def test_random_keys_in_paths_are_reported_once(spark):
    # Keys drawn for the test; none is a real credential.
    drawn = random.Random(12)
    texts = [f"see /hooks-v1/{''.join(drawn.choices(string.ascii_letters + string.digits, k=40))} now" for _ in range(100)]
    texts += [f"see /hooks-v1/this-is-the-ordinary-title-of-article-{i} now" for i in range(100)]
    found = secrets.secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    ends = {r["doc_id"]: [x["end"] for x in r["random"]] for r in found}
    assert sum(ends[i] == [54] for i in range(100)) > 85 and not any(ends[i] for i in range(100, 200))


def test_pipeline_stages_keep_all_columns(spark, docs, tmp_path):
    labels = [(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(60)] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "test")
        assert kept.columns == docs.columns and kept.count() > 0, name
    assert stage is corpus_pipeline.mix_sources
    assert corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).count() >= kept.count()
