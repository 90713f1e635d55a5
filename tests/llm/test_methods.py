"""The methods behind the operators, against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spikewatch.llm import decontamination, license_scan, line_dedup, packing, queries, simhash_dedup, toxicity


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_lines_share_a_key_and_are_verified():
    random.seed(3)
    for edits in (1, 2, 3):
        pairs = []
        for _ in range(300):
            line = [random.choice("abc") for _ in range(random.randrange(edits + 1, 16))]
            other = list(line)
            for _ in range(random.randrange(5)):
                at = random.randrange(len(other) + 1)
                other[at : at + random.randrange(2)] = random.choice(["", "a", "b"])
            pairs.append(("".join(line), "".join(other)))
        letters = [np.array([ord(c) for c in s], np.int64) for p in pairs for s in p]
        parts = [x for a, b in zip(letters[::2], letters[1::2], strict=True) for x in line_dedup.differing(a, b)]
        close = [edit_distance(a, b) <= edits for a, b in pairs]
        left = np.arange(0, 2 * len(pairs), 2)
        assert line_dedup.within_edits(letters, left, left + 1, edits).tolist() == close
        assert line_dedup.within_edits(parts, left, left + 1, edits).tolist() == close
        for (a, b), near in zip(pairs, close, strict=True):
            if near and min(len(a), len(b)) > edits:
                assert line_dedup.segment_keys(a, edits) & line_dedup.segment_keys(b, edits)


def test_linked_lines_connect_all_close_ones():
    random.seed(3)
    lines = ["".join(random.choice("abcd é") for _ in range(34)) for _ in range(5)]
    while len(lines) < 90:
        line = list(random.choice(lines))
        for _ in range(random.randrange(1, 4)):
            at = random.randrange(len(line))
            line[at : at + random.randrange(2)] = random.choice(["", "a", "f"])
        lines.append("".join(line))
    lines = sorted(set(lines))
    ids = list(range(len(lines)))

    def classes(links):
        own = list(ids)
        for a, b in links:
            own = [min(own[a], own[b]) if c in (own[a], own[b]) else c for c in own]
        return own

    # The same lines in two groups, as lines that share two segments are.
    batch = pa.RecordBatch.from_pydict({"group": [5] * len(ids) + [9] * len(ids), "digest": ids * 2, "line": lines * 2})
    found = [link for b in line_dedup.close_lines(iter([batch]), 2) for link in zip(*b.to_pydict().values(), strict=True)]
    close = [(a, b) for a in ids for b in range(a) if edit_distance(lines[a], lines[b]) <= 2]
    assert classes(found) == classes(close)
    assert len(found) == 2 * (len(ids) - len(set(classes(close))))


def test_long_lines_are_verified_many_at_once(monkeypatch):
    sizes, verify = [], line_dedup.within_edits
    monkeypatch.setattr(line_dedup, "within_edits", lambda x, left, *rest: sizes.append(len(left)) or verify(x, left, *rest))
    # Made-up lines with three letters of their own each, so that no two of them are close.
    lines = [f"{'ab' * 99}{x}{'cd' * 99}{x}{'ef' * 99}{x}" for x in "ghijklmnopqrstuvwxyz"]
    columns = {"group": [1] * len(lines), "digest": range(len(lines)), "line": lines}
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    assert list(line_dedup.close_lines(iter([batch]), 2)) == []
    assert len(sizes) == 1 and sizes[0] > len(lines)


def test_most_items_with_all_edits_allowed_are_found():
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(500)]
    for length in (15, 35, 59, 150):
        items = [(i, " ".join(random.choices(vocabulary, k=length))) for i in range(40)]
        texts = []
        for _, item in items * 5:
            words = item.split()
            for _ in range(length // 5):
                at = random.randrange(len(words))
                words[at : at + random.randrange(2)] = random.choice([[], ["new"], random.choices(vocabulary)])
            texts.append(" ".join(["before", *words, "after"]))
        found = decontamination.find_items(texts, decontamination.index_items(items, 0.8))
        hits = sum(i % 40 in [item for item, *_ in own] for i, own in enumerate(found))
        assert hits >= 0.9 * len(texts), (length, hits)


def test_word_by_word_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    words = packing.word_ids(*packing.tokenizer_files(folder))
    end = "<|endoftext|>"
    plain = ("", " ", "a", "it's  two", "x \n y", "\n\n z", "Größe, 12 €!\tend ", "a  b", " lead\n")
    for text in (*plain, "x\n ", end, f"one{end}two", f"a\n {end} b {end}{end}\n", "<|endoftext|", f"<{end}>"):
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequence_plan_covers_the_demand():
    rng = np.random.default_rng(1)
    for blocks in (1, 30, 3000):
        demand = np.bincount(rng.integers(1, 257, blocks), minlength=257)
        filled = {}
        for (kind, first, each, sequence), until in zip(plan := packing.plan_sequences(demand).tolist(), ends(plan, demand), strict=True):
            for rank in range(first, until):
                filled[sequence + (rank - first) // each] = filled.get(sequence + (rank - first) // each, 0) + kind
        assert max(filled.values()) <= 256
        assert sum(filled.values()) == demand @ np.arange(257)
        assert len(filled) <= 1.01 * max(demand @ np.arange(257) / 256, demand[129:].sum()) + 2


def ends(plan, demand):
    following = [*plan[1:], [0, 0, 0, 0]]
    return [after[1] if after[0] == row[0] else int(demand[row[0]]) for row, after in zip(plan, following, strict=True)]


def test_near_links_join_all_close_fingerprints(spark):
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(60)}
    for own in list(prints):
        for _ in range(random.choice([0, 1, 30])):
            prints.add(own ^ sum(1 << b for b in random.sample(range(64), random.randrange(1, 5))))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    links = simhash_dedup.near_links(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), 3).collect()
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ordered = sorted(prints)
    for a, b in links:
        assert (ordered[a] ^ ordered[b]).bit_count() <= 3
        root[max(find(a), find(b))] = min(find(a), find(b))
    for i, a in enumerate(ordered):
        for j in range(i):
            assert (a ^ ordered[j]).bit_count() > 3 or find(i) == find(j)


def test_licence_expressions():
    assert license_scan.evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl-3"}, True)
    assert license_scan.evaluate("(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0") == (
        {"mit", "apache-2", "gpl-2"}, False)
    assert license_scan.evaluate("MIT AND") is None and license_scan.evaluate("(MIT") is None


def test_segments_are_maximal():
    random.seed(2)
    for _ in range(200):
        scores = [random.choice([-0.25, -0.25, 1.0, -2.0, 0.5]) for _ in range(12)]
        at = [i for i, s in enumerate(scores) if s != -0.25]
        found = toxicity.segments(at, [scores[i] for i in at])
        best = max(sum(scores[i:j]) for i in range(12) for j in range(i + 1, 13))
        assert best <= 0 or abs(max(s for _, _, s in found) - best) < 1e-9


def test_toxicity_and_quality_on_labelled_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.93
    judged = queries.site_document_quality(spark, sf001).join(labels, "doc_id").toPandas()
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.95


def test_only_known_licences_become_labels():
    tag = "SPDX-License-Identifier: "
    for text, labels in [
        ("ISC, see file", "isc"), ("MIT and the rest applies", "mit"), ("Mitre-Custom", ""), ("Apache-2.0.", "apache-2"),
        ("(MIT OR Apache-2.0) */", "apache-2,mit"), ("GPL-2.0+ with Classpath-exception-2.0\nMIT", "gpl-2"), ("the", ""), ("", ""),
    ]:
        assert license_scan.scan_text(tag + text)[5] == labels, text


def test_many_tags_take_no_longer_each():
    found = license_scan.scan_text("spdx-license-identifier: MIT\n" * 50_000)
    assert found[5:] == ("mit", license_scan.TAG_SCORE, True)


def test_pair_filter_keeps_all_windows_within_the_edits():
    # Against every item and window by plain edit distance: no other window is found, and nearly all of these.
    random.seed(6)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(random.choices(words, k=random.choice([5, 12, 76])))) for i in range(20)]
    texts = ["", "w1 w2"]
    for _, item in items * 3:
        edited = item.split()
        for _ in range(len(edited) // 5):
            edited[random.randrange(len(edited))] = random.choice(words)
        texts.append(" ".join([*random.choices(words, k=random.randrange(4)), *edited, *random.choices(words, k=3)]))
    found = decontamination.find_items(texts, decontamination.index_items(items, 0.8))
    hits = {(i, item) for i, own in enumerate(found) for item, *_ in own}
    close = set()
    for i, text in enumerate(texts):
        own = text.split()
        for item, wanted in items:
            size = len(wanted := wanted.split())
            most = size // 5
            # Ends of the least row of an alignment that may start and end anywhere.
            row = [0] * (len(own) + 1)
            for a, x in enumerate(wanted, 1):
                before, row[0] = row[0], a
                for b, y in enumerate(own, 1):
                    before, row[b] = row[b], min(row[b] + 1, row[b - 1] + 1, before + (x != y))
            if min(row) <= most:
                close.add((i, item))
    assert hits <= close and len(hits) >= 0.9 * len(close), (len(hits), len(close))
