"""Corpus operators against plain brute-force versions, on the documents table and on made-up odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from provisio.llm import (chunk_fingerprints, language_id, license_scan, packing, page_text, personal_data, quality, sharding,
                          simhash, source_mix)

# Made up for these tests: texts at the edges of every rule, with invented addresses, numbers and notices.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "İstanbul Ünïcode 😀 \x1c\x85 x", "mit license mit license MIT-License cc by", "GNU  General\nPublic license. CC BY",
    "x@y.z@a.b.c_d@e.f +1 (555) 010-9999 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111 4111-1111-1111-1112 1 1.2 3.4.5.6",
    "😀 mail me.now+tag@ex-ample.co.uk, +1+2 +12345678901234567 +1 2345678", "a.@b @c.d e@f g@h. i@j.k. 5500000000000004 55 5500000000000004",
    "same line here\nsame line here\n\n \nsame line here\nother", "one two three four five six seven eight nine " * 9,
    "long " * 30000, "x" * 70000, "ab@" * 3000 + "a.b", "#*$%&|<> &&&", "two words", "exactly three words", "Exactly THREE words",
] + ["the same copy of one text"] * 5


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, ("de", None)[i % 2], (None, "b", "a")[i % 3], 0, 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long")


@pytest.fixture(scope="module")
def odd_folder(odd_docs, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-corpus"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module", params=["table", "odd", "empty"])
def folder(request, sf001, odd_folder, spark, tmp_path_factory):
    if request.param != "empty":
        return {"table": sf001, "odd": odd_folder}[request.param]
    out = str(tmp_path_factory.mktemp("no-corpus"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_folder}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


def texts_of(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return {r[0]: r[1] or "" for r in rows}, {r[0]: r[2] for r in rows}


WORD = r"[^\x20\x09-\x0D]+"


def test_personal_data_spans_match_plain_patterns(spark, folder):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, found):
        digits = re.sub(r"\D", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in found.split(".")), "phone": lambda: 8 <= len(digits) <= 15,
                "card": lambda: 16 <= len(digits) <= 19 and sum(
                    int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(digits[::-1])) % 10 == 0}[kind]()

    texts, _ = texts_of(spark, folder)
    rows = personal_data.personal_data_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = {k: [m.span() for m in re.finditer(p, texts[r.doc_id]) if len(m[0]) < 4000 and passes(k, m[0])] for k, p in patterns.items()}
        joined = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(x) for x in spans.values()]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.spans.startswith(joined)


def test_masking_replaces_only_personal_data():
    # The address, token and login are invented.
    assert personal_data.mask_text('write to a.b@c.org, token = "0123456789abcdef01" ok') == 'write to <email>, token = "<identifier>" ok'
    assert personal_data.mask_text("see https://me:pass1@host.org/x") == "see https://<login>/x"
    assert personal_data.mask_text("nothing private, 12 apples at 3.5") == "nothing private, 12 apples at 3.5"
    assert personal_data.mask_text(None) is None


@pytest.mark.parametrize("text, masked", [  # All keys and numbers are made up for the test or published as examples.
    ("IBAN: DE89 3704 0044 0532 0130 00 is ours", "IBAN: <identifier> is ours"),
    ("iban GB82WEST12345698765432.", "iban <identifier>."),
    ("İ Iban: BE68 5390 0754 7034 with thanks", "İ Iban: <identifier> with thanks"),
    ("IBAN: DE88 3704 0044 0532 0130 00", "IBAN: DE88 3704 0044 0532 0130 00"),
    ("token=eyJhbGciOi1.eyJzdWIiOiIx.c2lnbmF0dXJl-_9. Next", "token=<identifier>. Next"),
    ("API key: 0a1b2c3d4e5f, apiKey=0a1b2c3d4e5f", "API key: <identifier>, apiKey=<identifier>"),
    ('{"Api_Key": "0a1b2c3d4e5f", "accessToken": "0a1b2c3d4e5f=="}', '{"Api_Key": "<identifier>", "accessToken": "<identifier>"}'),
    ("passWord: tr0ub4dor&3x!z", "passWord: <identifier>"),
    ("password: hunter2, Bearer 0a1b2c3d4e5f", "password: <identifier>, Bearer <identifier>"),
    ("The token limit-4096 and password reset-2fa pages", "The token limit-4096 and password reset-2fa pages"),
    ("SSN 078 05 1120, Passport No. C01X00T47", "SSN <identifier>, Passport No. <identifier>"),
    ("Account number: 1234 5678 9012 now", "Account number: <identifier> now"),
    ("The secret. Version2024 of the tokenizer2000x is no password protection", "The secret. Version2024 of the tokenizer2000x is no password protection"),
])
def test_identifiers_are_masked_in_their_usual_spelling(text, masked):
    assert personal_data.mask_text(text) == masked


@pytest.mark.parametrize("limit", [300, 20000, 10**9])
def test_shards_fit_and_only_large_ones_split(spark, sf001, odd_docs, limit):
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_docs.withColumn("doc_id", F.lit(None).cast("long")), odd_docs.limit(0)):
        rows = sharding.assign_shards(docs, limit=limit).collect()
        assert len(rows) == docs.count()
        sizes, members = defaultdict(int), Counter()
        for r in rows:
            sizes[r["shard"]] += r["size"]
            members[r["shard"]] += 1
        assert all(r["shard_bytes"] == sizes[r["shard"]] for r in rows)
        assert all(size <= limit or members[s] == 1 for s, size in sizes.items())
        under = lambda prefix: sum(size for s, size in sizes.items() if s.startswith(prefix))
        assert all(under(s[:-1]) > limit for s in sizes if s)
        assert not any(a != b and b.startswith(a) for a, b in zip(sorted(sizes), sorted(sizes)[1:]))


def water_fill(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def test_mix_meets_source_targets(spark, folder):
    texts, sources = texts_of(spark, folder)
    rows = source_mix.source_mix_plan(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    totals, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall(WORD, texts[r["doc_id"]])) and 0 <= r["taken"] <= 2 * r["size"]
        totals[sources[r["doc_id"]]] += r["size"]
        taken[sources[r["doc_id"]]] += r["taken"]
    goal = water_fill(totals)
    for r in rows:
        s = sources[r["doc_id"]]
        assert r["source_size"] == totals[s] and r["target"] == pytest.approx(goal[s]) and abs(taken[s] - goal[s]) <= 1
    assert {r["doc_id"]: r["taken"] for r in source_mix.source_mix_plan(spark, folder).collect()} == {r["doc_id"]: r["taken"] for r in rows}


def test_mixed_corpus_holds_the_words_taken(spark, odd_docs, odd_folder):
    taken = {r["doc_id"]: r["taken"] for r in source_mix.source_mix_plan(spark, odd_folder).collect()}
    mixed, words = source_mix.mix_sources(odd_docs), Counter()
    assert mixed.columns == odd_docs.columns
    for r in mixed.collect():
        assert ODD_TEXTS[r["doc_id"]].startswith(r["text"])
        words[r["doc_id"]] += len(re.findall(WORD, r["text"]))
    assert words == Counter({k: v for k, v in taken.items() if v})


def test_chunk_fingerprints_survive_insertions():
    rng = random.Random(7)
    text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000))
    whole = chunk_fingerprints.fingerprint_text(text)
    assert chunk_fingerprints.containment(whole, chunk_fingerprints.fingerprint_text("new start " + text)) > 0.95
    assert chunk_fingerprints.containment(whole, chunk_fingerprints.fingerprint_text(text[:9000])) > 0.95
    assert chunk_fingerprints.containment(whole, chunk_fingerprints.fingerprint_text(text[::-1])) < 0.05
    for data in (text.encode(), b"", b"a" * 5000, "é".encode() * 40):
        ends = chunk_fingerprints.chunk_ends(data)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == len(data) and all(size <= chunk_fingerprints.MAX_CHUNK for size in sizes)
    assert chunk_fingerprints.containment("", "") == 1.0 and chunk_fingerprints.containment("", whole) == 0.0


def test_chunk_ends_do_not_depend_on_how_bytes_are_read(monkeypatch):
    data = random.Random(3).randbytes(20000)
    ends = chunk_fingerprints.chunk_ends(data)
    monkeypatch.setattr(chunk_fingerprints, "HASHED_AT_ONCE", 999)
    assert chunk_fingerprints.chunk_ends(data) == ends


def test_license_mentions_match_a_word_by_word_search(spark, folder):
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    texts, _ = texts_of(spark, folder)
    for r in license_scan.license_report(spark, folder).collect():
        lower = texts[r.doc_id].translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for label, p in phrases.items()} if \
            re.search("license|cc", lower) else {}
        places = sorted(i for at in found.values() for i in at)
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert r.base_labels == ",".join(sorted(k for k, at in found.items() if at))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels)


def test_license_rules_suppress_contained_detections(spark):
    # Invented notices.
    texts = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0", "GNU Lesser General Public License v2.1",
             "Licensed under CC BY-NC 4.0", "All Rights Reserved. Under the BSD 3-Clause License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: sorted(x.label for x in r.licenses) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: ["apache", "apache-2.0"], 1: ["mpl-2.0"], 2: ["lgpl-2.1"], 3: ["cc-by", "cc-by-nc-4.0"], 4: ["all-rights-reserved", "bsd-3-clause"]}


def test_license_notices_in_their_usual_wording(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "See https://opensource.org/licenses/MIT.": "mit", "https://opensource.org/license/mit/": "mit",
        "Licensed under MIT": "mit", "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "This program is licensed under GPLv3.": "gpl-3.0", "License: GPL-2.0+": "gpl-2.0", "released under the GNU GPL": "gpl",
        "You may use it under the LGPL.": "lgpl", "LGPLv2.1 or later": "lgpl-2.1", "the GNU Lesser General Public License": "lgpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License": "gpl,gpl-3.0",
        "GNU Affero General Public License": "agpl", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "Subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0", "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0", "Wir fahren mit dem Zug": "", "Apache 2.4 is a server": "",
    }
    docs = spark.createDataFrame(list(notices.items()), "text string, expected string")
    for r in license_scan.scan_licenses(docs).collect():
        assert (r.text, ",".join(sorted({x.label for x in r.licenses}))) == (r.text, r.expected)


def test_packing_is_an_exact_partition(spark, folder):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    texts, _ = texts_of(spark, folder)
    pieces, sequences, total = defaultdict(list), defaultdict(list), 0
    for r in packing.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, ids in zip(texts, own.encode_batch(list(texts.values()), add_special_tokens=False)):
        ids = [*ids.ids, 0]
        total += len(ids)
        found = sorted(pieces[doc])
        assert [p[0] for p in found] == list(range(len(found))) and sum(p[2] for p in found) == len(ids)
        assert len(found) == -(-len(ids) // 2048) and all(p[2] == 2048 for p in found[1:])
        for _, start, length, crc in found:
            assert crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[start:start + length]))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 2048
    assert len(sequences) <= 1.02 * total / 2048 + 2


def test_sequence_plans_place_every_piece_once():
    rng = random.Random(5)
    for case in range(12):
        counts = {rng.randint(1, 2048 if case % 2 else 900): rng.randint(1, 10**rng.randint(0, 6)) for _ in range(rng.choice([1, 5, 300]))}
        seen, load = Counter(), 0
        for length, first, n, sequence, offset in packing.plan_sequences(counts).tolist():
            assert first == seen[length] and 0 <= offset <= 2048 - length
            seen[length] += n
            load = max(load, sequence + n)
        assert seen == Counter(counts)
        assert load <= 2.1 * sum(k * v for k, v in counts.items()) / 2048 + 2


def test_quality_statistics_match_plain_counts(spark, folder):
    texts, _ = texts_of(spark, folder)
    for r in quality.quality_verdicts(spark, folder).collect():
        text = texts[r.doc_id]
        words = re.findall(WORD, text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_quality_numbers_do_not_depend_on_how_bytes_are_read(monkeypatch):
    texts = pa.array([t for t in ODD_TEXTS if len(t or "") < 5000] + ["ab cd  e\n" * 40, "x" * 100])
    whole = quality.Batch(texts)
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 7)
    parts = quality.Batch(texts)
    assert (whole.words == parts.words).all() and (whole.word_edges == parts.word_edges).all()
    assert len(set(whole.words.tolist())) == len({w for t in texts.to_pylist() for w in re.findall(WORD, t or "")})


def test_quality_features_do_not_depend_on_the_other_texts():
    import pyarrow as pa

    texts = ["one two three", "", "a", "ab", "é b", " ", "same same", "abc", "last words"]
    together = quality.hashed_features(quality.Batch(pa.array(texts)))
    for i, text in enumerate(texts):
        for (found, edges), (alone, _), width in zip(together, quality.hashed_features(quality.Batch(pa.array([text]))), (1, 2, 4)):
            assert found[edges[i]:edges[i + 1]].tolist() == alone.tolist()
            assert len(alone) == max(0, (len(text.encode()) if width == 4 else len(text.split())) - width + 1)


def test_quality_model_is_fitted_in_a_task_not_in_the_driver(spark, sf001, monkeypatch):
    monkeypatch.setattr(quality, "fit_quality", lambda texts, good: (np.zeros((2, 3), np.float32), float(os.getpid()), float(len(texts))))
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    weights, process, n = quality.train_quality(docs, labels)
    assert weights.shape == (2, 3) and n == docs.join(labels.where("quality IS NOT NULL"), "doc_id").count() > 0
    assert process != os.getpid()


def test_quality_model_separates_labelled_documents_it_has_not_seen(spark, sf001):
    root = os.path.dirname(sf001)
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet")
    seen = labels.where("doc_id % 2 = 0")
    judged = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").withColumn("q", quality.judge_quality(F.col("text"), quality.train_quality(docs, seen)))
    found = Counter((r[0], r[1] >= quality.MIN_PROBABILITY) for r in judged.select("quality", "q.probability").collect())
    assert found[1, True] >= 0.98 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.9 * (found[0, True] + found[0, False])


def brute_fingerprint(text):
    words = re.findall(WORD, text.translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, folder):
    texts, _ = texts_of(spark, folder)
    prints = {d: brute_fingerprint(t) for d, t in texts.items()}
    group = {d: d for d in texts}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    rows = simhash.near_duplicate_components(spark, folder).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {d: (f"{prints[d]:016x}", top(d)) for d in ids} and len(rows) == len(ids)


@pytest.mark.parametrize("crowd", [2, 32])
def test_close_fingerprints_connect_dense_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(11)
    values = {0, 1, -1}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(40):
            at ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(at - (1 << 64) if at >> 63 else at)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    found = {r.node: r.label for r in simhash.connected_groups(links).collect()}
    left, expected = set(values), {}
    while left:
        part, grow = set(), [left.pop()]
        while grow:
            part.add(v := grow.pop())
            near = {w for w in left if ((v ^ w) & (1 << 64) - 1).bit_count() <= 2}
            left -= near
            grow += near
        if len(part) > 1:
            expected |= dict.fromkeys(part, min(part))
    assert found == expected


def test_dropping_near_duplicates_keeps_one_of_each_group(spark, odd_docs):
    docs = odd_docs.unionByName(odd_docs.where("doc_id = 17")).unionByName(odd_docs.where("doc_id in (18, 19)").withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.drop_near_duplicates(docs)
    rows = kept.collect()
    assert set(kept.columns) == set(docs.columns)
    assert Counter(r.doc_id for r in rows) == Counter({min(j for j, u in enumerate(ODD_TEXTS) if brute_fingerprint(u or "") == brute_fingerprint(t or ""))
                                                      for t in ODD_TEXTS})


PAGES = {  # Invented pages.
    None: "", "": "", "plain text only, with a full sentence of words.": "plain text only, with a full sentence of words.",
    "<nav><a href=x>Menu</a></nav><article><h1>T &amp; U</h1><p>One\n two<br>three<p>Four <b>five</b>six</article><footer>Foot</footer>": "T & U\n\nOne two three\n\nFour fivesix",
    "<body><main><p>Text one of the page.</p><aside>Side</aside><div class='cookie-notice'>We use cookies</div><p>Short.</p>"
    "<section id=comments><p>First! Great article, thanks for it.</p></section></main><form>Name</form></body>": "Text one of the page.\n\nShort.",
    "<article><p>A<script>var x='</p>'</script>B</p><!-- no --><style>p{}</style><p hidden>secret</p></article>": "AB",
    '<article><p>Text <span class="ad">Buy <b>now</b></span> more</p><p>One<i hidden>x</i> two <a class="share" href=x>Share</a></p></article>': "Text more\n\nOne two",
    '<body>Text of the page <span class="ad">Buy</span> goes on here.</body>': "Text of the page goes on here.",
    "<article><h2 id='search'>Search</h2><p>How words are found in long texts.</p><section id=related-work><h2>Related work</h2><p>Others tried this "
    "before us, as the tags of old books show.</p></section><section id='related'><h2>Related</h2><p><a href=x>Another story</a></p></section></article>":
        "Search\n\nHow words are found in long texts.\n\nRelated work\n\nOthers tried this before us, as the tags of old books show.",
    "<article><p>One<svg/> two <svg class='a>b' d=\"M0\" /> three<svg><text>no</text><svg/></svg></p><p><title-text>Four</title-text></p></article>": "One two three\n\nFour",
}


def test_main_text_of_small_pages(spark, sf001):
    model = page_text.train_page_model(spark.read.parquet(f"{sf001}/pages.parquet"))
    for page, text in PAGES.items():
        assert page_text.main_text(page, *model) == text
    deep = f"<article><p>{'<b>' * 1500}<a href=x>Link</a>{'</b>' * 1500}</p><p>Later text of this article.</p></article>"
    assert page_text.main_text(deep, *model).endswith("Later text of this article.")
    assert page_text.main_text("<a <b \" ' <" * 20000, *model) is not None
    assert page_text.main_text("<div>" * 20000 + "deep", *model) is not None


def test_content_marginals_match_full_enumeration():
    rng = random.Random(4)
    for _ in range(30):
        nodes = [page_text.Node(-1, "html", ())]
        for _ in range(rng.randint(0, 7)):
            page_text._add(nodes, rng.randrange(len(nodes)), rng.choice(["p", "div", "body", "nav"]), ())
        odds = {f"tag {t}": rng.uniform(-3, 3) for t in ("p", "div", "nav", "body")}
        steps = [[1 - p, p] for p in (rng.random() for _ in range(3))]
        total, content = 0.0, [0.0] * len(nodes)
        for states in product((0, 1), repeat=len(nodes) - 1):
            states, weight = (0, *states), 1.0
            for node, state in zip(nodes[1:], states[1:]):
                weight *= 1 / (1 + math.exp(-odds[f"tag {node.tag}"] * (1 if state else -1)))
                weight *= steps[2 if nodes[node.parent].tag in page_text.FRAME else states[node.parent]][state]
            total += weight
            content = [c + weight * s for c, s in zip(content, states)]
        assert page_text.content_marginals(nodes, odds, steps) == pytest.approx([c / total for c in content])


def test_main_text_is_the_article_of_every_page(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    import html
    for r in page_text.page_main_text(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id] or "", re.S)
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in re.split("</?(?:p|h1|li|ul)>", article[1])]
        assert "".join(r.text.split()) == "".join("".join(blocks).split()) and r.n_chars == len(r.text)


def test_word_chances_sum_over_all_segmentations():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names, chances = language_id.fit_languages(["the house of the rising sun", "das haus der sonne"], ["en", "de"], vocabulary)
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    number = {model.id_to_piece(i): i for i in range(model.get_piece_size())}
    for word in ("the", "sonne", "hausωthe"):
        text = "▁" + word
        reach = [1.0] + [0.0] * len(text)
        for b in range(1, len(text) + 1):
            reach[b] = reach[b - 1] * language_id.RARE_LETTER + sum(
                reach[a] * chances[number[text[a:b]], 0] for a in range(b) if text[a:b] in number)
        cut = language_id.Segmentations(["x", word, "yz"], vocabulary)
        assert cut.forward(chances)[cut.last[1], 0] == pytest.approx(reach[-1], rel=1e-9)


def test_languages_of_held_out_documents(spark, folder):
    rows = language_id.document_languages(spark, folder).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    right = total = 0
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", docs[r.doc_id].text or ""))
        if r.held_out and len(docs) > 100 and r.lang_pred != "und":
            right, total = right + (r.lang_pred == docs[r.doc_id].lang), total + 1
    assert right >= 0.97 * total
