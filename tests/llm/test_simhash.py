"""Fingerprints and groups against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from orderpulse.llm import simhash as S


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _groups(bits: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each is connected to."""
    left, out = set(bits), {}
    for first in sorted(bits):
        waiting = [first] if first in left else []
        left -= {first}
        while waiting:
            at = waiting.pop()
            out[at] = first
            near = {x for x in left if (x ^ at).bit_count() <= 3}
            left -= near
            waiting += near
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.fixture()
def families() -> list[int]:
    """Made-up fingerprints: chains and clouds around some centres, and others at random."""
    draw = random.Random(5)
    out = {0, (1 << 64) - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for step in range(40):
            flipped = at
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                flipped ^= 1 << bit
            out.add(flipped)
            if step % 4 == 0:
                at = flipped
    return sorted(out | {draw.getrandbits(64) for _ in range(200)})


@pytest.mark.parametrize("many", [S.MANY, 5, 0])
def test_no_link_is_lost_or_made_up(spark, families, many):
    table = spark.createDataFrame([(_signed(x),) for x in families], "bits bigint").repartition(3)
    links = [(a % 2**64, b % 2**64) for a, b in S.near_fingerprints(table, many).collect()]
    wanted, parent = _groups(families), {x: x for x in families}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert wanted[a] == wanted[b]
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert {x: root(x) for x in families} == wanted


def test_every_near_pair_shares_a_key(spark):
    draw = random.Random(1)
    pairs = []
    for _ in range(3000):
        a = b = draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(0, 3)):
            b ^= 1 << bit
        pairs.append((_signed(a), _signed(b)))
    table = spark.createDataFrame(pairs, "a bigint, b bigint")
    assert table.where(~S.F.arrays_overlap(S.keys(S.F.col("a")), S.keys(S.F.col("b")))).count() == 0


def test_long_texts_in_slices(monkeypatch):
    draw = random.Random(2)
    text = "".join(draw.choice(["Word", "é", "a", " ", "\n", "  ", " ", "long" * 9]) for _ in range(3000))
    whole = S.simhash(text)
    assert whole == _fingerprint(text)
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(S, "SLICE", size)
        assert S.simhash(text) == whole
        assert [S.simhash(x) for x in ("", " ", "a", " a b ", "a b c", "A  b\tC d")] == [
            _fingerprint(x) for x in ("", " ", "a", " a b ", "a b c", "A  b\tC d")]


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = {1: base, 2: base.upper(), 3: base.replace("w7 ", "v7 "), 4: None, 5: "", 6: " \n", 7: "one two", 8: "x" * 2_000_000,
             9: " " * 2_000_000, 10: base.replace("w", "u")}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, base, "x"), (3, texts[3], "x"), (None, "alone here", "x")]
    found = S.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, bits string")).collect()
    wanted = {(i, t): _fingerprint(t) for i, t, _ in rows}
    groups = _groups(sorted(set(wanted.values())))
    least = {}
    for (i, _), bits in wanted.items():
        if i is not None:
            least[groups[bits]] = min(i, least.get(groups[bits], i))
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((i, f"{wanted[i, t]:016x}", least.get(groups[wanted[i, t]]))) for i, t, _ in rows)


def test_empty_table(spark):
    assert S.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
