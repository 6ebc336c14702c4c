"""Near duplicates, repeated substrings and repeated lines, against brute force. All texts are made up."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np

from medallion.llm import lines, lcpmerge, simhash, substrings

DDL = "version string, doc_id long, text string, id string, hashes int"


def frame(spark, rows):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([("v", i, t, None, 3) for i, t in rows], DDL).repartition(3)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh ", k=rng.randint(3, 9))).strip() or "a" for _ in range(words))


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [prose(rng, 300) for _ in range(6)]
    rows = [(k, base[k % 6].replace("a", "b", k // 12)) for k in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "two words"), (103, "two words"), (None, base[0]), (104, "Ünï " * 40)]
    for tile_rows in (20_000, 3):
        got = simhash.near_duplicate_groups(frame(spark, rows), tile_rows=tile_rows).collect()
        assert len(got) == len(rows)
        fps = {i: simhash.fingerprint(t or "", 3) for i, t in rows if i is not None}
        for row in got:
            reached, front = set(), {row.fp}
            while front:
                near = {i for i, f in fps.items() if any(((f ^ g) & (2**64 - 1)).bit_count() <= 2 for g in front)} - reached
                reached, front = reached | near, {fps[i] for i in near}
            assert row.component == min(reached)
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


def brute_cut(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                covered[i : i + length] = True
        yield bytes(b for b, c in zip(t, covered) if not c)


def test_repeated_substrings_equal_brute_force(spark):
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (9, 12, 16, 40)]
    rows = [(k, " ".join([prose(rng, 20), rng.choice(shared), prose(rng, 9), rng.choice(shared)])) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "ab" * 200), (103, "é" * 99), (104, rows[0][1]), (104, rows[0][1]), (None, "z" * 80)]
    for length in (60, 90):
        got = substrings.remove_repeated_substrings(frame(spark, rows), length=length).collect()
        texts = [(t or "").encode() for _, t in rows]
        want = Counter((i, len(t), k) for (i, _), t, k in zip(rows, texts, brute_cut(texts, length)))
        assert Counter((r.id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert substrings.remove_repeated_substrings(frame(spark, [])).count() == 0


def test_merged_runs_are_sorted_with_true_prefixes():
    rng = random.Random(5)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    merged = lcpmerge.merge_runs([lcpmerge.front_code(r) for r in runs])
    keys = [key for _, _, key, _ in merged]
    assert keys == sorted(k for r in runs for k in r)
    assert [s for _, _, _, s in merged][1:] == [lcpmerge.shared_prefix(a, b) for a, b in zip(keys, keys[1:])]
    assert all(runs[r][k] == key for r, k, key, _ in merged)


def test_later_runs_of_lines_go_and_first_ones_stay(spark):
    licence = "Line one of terms\nLine two of terms\nLine three of terms\nLine four of terms"
    rows = [
        (1, f"First\n{licence}\nEnd of first"),
        (2, f"Second\n\n  {licence}\nEnd of second"),
        (3, "Alone\nLine two of terms\nStill alone"),
        (4, "same\n" * 6 + "last"),
        (5, None),
        (6, ""),
        (7, licence),
        (None, "no id\nat all"),
        (8, "twice\nthe same\nrow"),
        (8, "twice\nthe same\nrow"),
    ]
    got = lines.drop_repeated_lines(frame(spark, rows))
    assert got.columns == ["version", "doc_id", "text", "id", "hashes"]
    texts = Counter((r.doc_id, r.text) for r in got.collect())
    want = [rows[0], (2, "Second\n\nEnd of second"), rows[2], rows[4], rows[5], (7, ""), *rows[7:]]
    assert not Counter(want) - texts
    [short] = [t for i, t in texts if i == 4]
    assert short.startswith("same\n") and short.endswith("last") and short.count("same") < 6
    assert lines.drop_repeated_lines(frame(spark, [])).count() == 0


def test_deleted_lines_are_those_of_runs_seen_before(spark):
    rng = random.Random(6)
    words = [60, 60, 20, 20, 20, *[5] * 9]
    docs = {k: rng.choices(range(len(words)), k=rng.randint(1, 9)) for k in range(80)}
    seen, due = set(), {}
    for doc, own in docs.items():
        due[doc] = set()
        # Runs are taken by where they start, as an earlier one may overlap a later one.
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(own[i:j])
                if len(run) >= 3 or sum(words[x] for x in run) >= 50:
                    due[doc] |= set(range(i + 1, j + 1)) if run in seen else set()
                    seen.add(run)
    rows = [(k, 0, own, [words[x] for x in own]) for k, own in docs.items()]
    frame = spark.createDataFrame(rows, "id long, version long, hashes array<long>, words array<int>").repartition(3)
    got = {r.id: set(r.lines) for r in lines.repeated_lines(frame).collect()}
    assert got == {doc: found for doc, found in due.items() if found}


def test_a_text_of_very_many_lines_ends_in_seconds(spark):
    own = [f"line {k % 40_000}" for k in range(50_000)]
    began = time.monotonic()
    [row] = lines.drop_repeated_lines(spark.createDataFrame([(1, "\r\n".join(own))], "doc_id long, text string")).collect()
    assert row.text.rstrip("\r").split("\r\n") == own[:40_000]
    assert time.monotonic() - began < 60


def test_short_lines_at_the_end_of_a_repeated_run_go_too(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    for run in ([passage, "one", "two"], ["one", "two", passage]):
        texts = [["first", passage, "last"], ["a", *run, "b"], ["c", *run, "d"]]
        got = lines.drop_repeated_lines(frame(spark, [(k, "\n".join(t)) for k, t in enumerate(texts)])).collect()
        assert {r.doc_id: r.text for r in got}[2] == "c\nd"
