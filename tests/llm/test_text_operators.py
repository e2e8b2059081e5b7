"""The text corpus operators against brute force, round trips and held-out labels.

All texts, pages and chat turns here are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import time
import zipfile
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from login_watch.llm import byte_bpe, chat, host_rules, html_text, licenses, packing, quality_model, simhash, top_k, warc
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, source string, code long, doc string"
BASE = " ".join(f"word{i}" for i in range(400))
ODD = [
    (1, BASE, "a", 1, "x"),
    (2, BASE, "a", 1, "x"),
    (2, BASE, "a", 1, "x"),
    (3, BASE.replace("word7 ", "other "), None, None, None),
    (4, None, "b", 2, "y"),
    (5, "", "b", 2, "y"),
    (None, "one two", "b", 2, "y"),
    (6, "Ünïcode text \u0085 with odd spaces " * 3000, None, 0, ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_links_match_brute_force():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))
    group = codes >> np.uint64(10)
    a, b = simhash.link_groups(group, codes, 2)
    root = {int(c): int(c) for c in codes} | dict(zip(a.tolist(), b.tolist()))
    sets = {}
    for c in codes.tolist():
        near = [d for d in codes.tolist() if d >> 10 == c >> 10 and (c ^ d).bit_count() <= 2]
        assert {root[d] for d in near} == {root[c]}
        sets.setdefault(root[c], []).append(c)
    assert all(r in members for r, members in sets.items())


def test_near_duplicates(docs, none):
    rows = simhash.near_duplicate_groups(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(ODD)
    assert groups[1] == groups[2] == 1 and groups[4] == groups[5] == 4 and groups[6] == 6
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids and 5 not in ids and None in ids
    assert simhash.near_duplicate_groups(none).count() == 0


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randrange(60))]
        spans = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, s in enumerate(spans) if spans.count(s) > 1 for k in range(8)}
        assert host_rules.repeated_words(words) == len(inside)


def test_host_rules(spark, docs, none):
    got = {r["doc_id"]: r for r in host_rules.judge(docs).collect()}
    assert got[1]["kept"] and got[3]["kept"] and not got[4]["kept"] and got[6]["base_failed"]
    assert host_rules.keep_good(docs).columns == docs.columns
    assert host_rules.judge(none).count() == 0
    rows = [(i, BASE if i % 10 else "", "good", 0, "") for i in range(100)]
    rows += [(i, "" if i % 10 else BASE, "bad", 0, "") for i in range(100, 200)]
    kept = host_rules.keep_good(spark.createDataFrame(rows, DOCS))
    assert {r["source"] for r in kept.collect()} == {"good"} and kept.count() == 90


def test_documents_of_one_host_are_spread(spark):
    """Without broadcast, no task joins more than a part of the host that holds nearly all documents."""
    rows = [(i, BASE, "hot" if i % 10 else None, 0, "") for i in range(4000)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = host_rules.judge(spark.createDataFrame(rows, DOCS))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_symbols_word_lengths_and_repeated_lines_count_as_failures(spark):
    words = BASE.split()[:60]
    junk = [
        " ".join(w + "$$$" for w in words),
        " ".join("abcdefghijklmnopqrst"[i % 20] + "0123"[i // 20] * 12 for i in range(60)),
        " ".join(chr(0x100 + i) for i in range(60)),
        "\n".join(f"{w}\nmenu\nhome\nmenu" for w in words[:30]),
    ]
    chinese = " ".join(chr(0x4E00 + i) * 15 for i in range(60))
    rows = [(i, text, "mixed", 0, "") for i, text in enumerate([*junk, chinese, *[BASE] * 10])]
    rows += [(i, BASE if i % 10 == 0 else junk[0], "junk", 0, "") for i in range(100, 200)]
    table = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in host_rules.judge(table).collect()}
    assert not any(got[i]["base_failed"] for i in (0, 1, 2, 3, 4, 100, 101))
    assert {i for i, r in got.items() if r["kept"]} == set(range(4, 15))
    assert {r["doc_id"] for r in host_rules.keep_good(table).collect()} == set(range(4, 15))


def test_quality_model_on_held_out_documents(spark, none):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(["river", "stone", "light", "house", "green"]) for _ in range(40)]
        good = i % 2
        rows.append((i, " ".join(words if good else [w + "$$$" for w in words]), None, 0, ""))
        labels.append((i, good))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scored = quality_model.with_score(docs, model).where(quality_model.held_out("doc.doc_id")).collect()
    right = [(r["score"] >= 0.5) == bool(r["doc"]["doc_id"] % 2) for r in scored]
    assert len(right) > 60 and sum(right) / len(right) > 0.95
    assert quality_model.keep_good(none, quality_model.train(none, labels)).count() == 0
    assert 0 <= quality_model.score(None, model) <= 1


def test_long_texts_are_encoded_as_whole_ones():
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(4)
    with ThreadPoolExecutor(2) as pool:
        for text in ["", "x" * 900, " " * 900, *("".join(rng.choices("ab1'st \n\t.é\x1c 漢", k=900)) for _ in range(150))]:
            ids = byte_bpe.encode(text, encoding, pool, chunk=50, overlap=20)
            assert ids.tolist() == encoding.encode_ordinary(text)
            assert byte_bpe.decode(ids, encoding) == text.encode()


def test_very_long_white_space_is_encoded():
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for space in (" " * 100_001, "\n " * 60_000, "\u00a0" * 100_000):
        for text in (space, f"a{space}b{space}", f"{space}1\n{space}'s end"):
            assert byte_bpe.encode_piece(text, encoding).tolist() == encoding.encode_ordinary(text)
    assert byte_bpe.decode(byte_bpe.encode_piece(" " * 3_000_000 + "x", encoding), encoding) == b" " * 3_000_000 + b"x"


def test_encoded_documents(spark, docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, want = byte_bpe.load_encoding(file), []
    for doc_id, text, *_ in ODD:
        ids = encoding.encode_ordinary(text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        want.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, byte_bpe.encode_documents(docs, file).collect()), key=repr) == sorted(want, key=repr)
    assert byte_bpe.encode_documents(none, file).count() == 0


def test_packing_plan_places_all_pieces():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([7, 16, 50])
        counts = {n: rng.randrange(1, 40) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, 7))}
        keys, firsts, sequences, offsets = packing.Plan(counts, capacity).lookup()
        used: dict[int, list] = {}
        for length, n in counts.items():
            for number in range(n):
                run = np.searchsorted(keys, (length << 48) + number, side="right") - 1
                used.setdefault(int(sequences[run] + number - firsts[run]), []).append((int(offsets[run]), length))
        for places in used.values():
            ends = 0
            for offset, length in sorted(places):
                assert offset == ends
                ends += length
            assert ends <= capacity


def test_packing_documents(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    file = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, file).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert [r["length"] for r in rows if r["doc_id"] in (4, 5)] == [1, 1]
    assert packing.pack(none, file).count() == 0

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = []
    for doc_id, text, *_ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or min(len(ids), 2048)
        starts = [0, *range(first, len(ids), 2048)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want.append((doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    assert sorted((tuple(r[:5]) for r in rows), key=repr) == sorted(want, key=repr)
    filled = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) == -(-filled // 2048)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rank_file_gives_the_ids_of_the_tokenizer(spark, scale):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoding = byte_bpe.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf_dir(scale)}/documents.parquet").select("text").collect()]
    texts += ["<|endoftext|>", *(f"a{chr(c)}b 1{chr(c)}2 .{chr(c)}. {chr(c)} " for c in range(0x3000))]
    assert [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)] == encoding.encode_ordinary_batch(texts)


def test_chat_folds_events_and_escapes_marks(spark):
    tricky = r"a <|end|> <\|turn|> <\\|x <"
    events = [
        (1, 0, 0, "start", "user", tricky),
        (1, 1, 1, "start", "assistant", None),
        (1, 1, 2, "delta", None, "wrong"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "he"),
        (1, 1, 5, "delta", None, "llo"),
        (1, 2, 6, "start", "user", "old"),
        (1, 2, 7, "edit", None, "new"),
    ]
    table = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    (row,) = chat.parse(chat.render(chat.final_messages(table))).collect()
    turns = [tuple(t) for t in row["turns"]]
    assert turns == [("user", tricky, False), ("assistant", "hello", True), ("user", "new", False)]
    (row,) = chat.format_conversations(table.where("turn = 0").union(table.where("turn = 0"))).collect()
    assert row["n_turns"] == 2 and row["loss_chars"] == 0
    assert row["turns_sha256"] == hashlib.sha256(f"user\n{tricky}\n".encode() * 2).hexdigest()
    assert chat.format_conversations(table.where("false")).count() == 0


@pytest.mark.parametrize("block_rows", [90, 4096])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.1, (700, 8)).round(2)
    vectors[300:330] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, []), (None, [0.1] * 8)]
    table = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got: dict[int, list] = {}
    for r in top_k.top_k(table.where("vec_id % 100 = 0"), table, block_rows=block_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        assert got[q] == [(-s, i) for s, i in best]
    assert top_k.top_k(table.where("false"), table).count() == 0


def test_bounds_exclude_most_vectors():
    rng = np.random.default_rng(7)
    vectors = np.floor(rng.normal(0, 0.125, (4096, 64)) * 1024).astype(np.int64)
    lists, none = top_k.SortedLists(np.arange(4096), vectors), np.full(40, -np.inf)
    scores = vectors @ vectors[:40].T
    np.fill_diagonal(scores, -(1 << 60))
    tenth = np.sort(scores, axis=0)[-10]
    for known, share in ((none, 0.2), (tenth.astype(float), 0.05)):
        can = lists.candidates(np.arange(40), vectors[:40], 10, known)
        assert can[scores >= tenth].all() and can.mean() < share


def test_licenses():
    text = "Intro.\nReleased  under the MIT License.\nLicensed under the Apache License, Version 2.0"
    found = licenses.find_licenses(text)
    assert [f[0] for f in found] == ["MIT", "Apache-2.0"] and text[found[0][2] : found[0][3]].startswith("Released")
    assert licenses.find_licenses("under the license of the city") == licenses.find_licenses(None) == []
    assert licenses.align("a b c d".split(), "b x d".split()) == [(1, 0), (3, 2)]


@pytest.mark.parametrize("name", licenses.WHOLE_TEXTS)
def test_whole_licence_texts(name):
    (text,) = (t.text for t in licenses.TEMPLATES if t.license == name and len(t.text) > 600)
    found = licenses.find_licenses(f"Some words.\nCopyright (c) 2020 Someone\n\n{text}\nMore words of the document.")
    assert [f[:2] for f in found] == [(name, 1.0)]


def test_near_twins_of_a_whole_text_are_not_taken_for_it():
    (gpl,) = (t.text for t in licenses.TEMPLATES if t.license == "GPL-3.0" and len(t.text) > 3000)
    (by_sa,) = (t.text for t in licenses.TEMPLATES if t.license == "CC-BY-SA-4.0" and len(t.text) > 3000)
    # made up for the test: another title, and one sentence left out
    affero = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n" + gpl.partition("2007")[2].replace("Finally, every program is threatened constantly by software patents.", "")
    assert {f[0] for f in licenses.find_licenses(affero)} == {"AGPL-3.0"}
    for name, license_id in [("Attribution", "CC-BY-4.0"), ("Attribution-NonCommercial", "CC-BY-NC-4.0")]:
        assert {f[0] for f in licenses.find_licenses(by_sa.replace("Attribution-ShareAlike", name))} == {license_id}


def test_licence_headers_and_own_templates(spark):
    texts = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "AGPL-3.0": "Licensed under the GNU Affero General Public License v3",
        "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
        "ISC": "// SPDX-License-Identifier: ISC",
    }
    for name, text in texts.items():
        assert [f[0] for f in licenses.find_licenses(text)] == [name]
    docs = spark.createDataFrame([(1, "Free for all readers of the Gazette."), (2, texts["ISC"])], "doc_id long, text string")
    own = [licenses.Template("Gazette", "free for all readers of the gazette", "gazette")]
    assert [r[:3] for r in licenses.scan_licenses(docs, templates=own).collect()] == [(1, "Gazette", 1.0)]


def test_short_notices_may_lack_a_word_but_not_the_name():
    variants = {
        "Licensed under the Apache License 2.0": ("Apache-2.0", 6 / 7),
        "Released under MIT License": ("MIT", 4 / 5),
        "It is available under the MIT license.": ("MIT", 4 / 5),
        "Licensed under the CC BY 4.0": ("CC-BY-4.0", 1.0),
        "Published under CC BY-NC 4.0": ("CC-BY-NC-4.0", 4 / 5),
    }
    for text, (name, coverage) in variants.items():
        assert [f[:2] for f in licenses.find_licenses(text)] == [(name, coverage)], text
    for text in ["Released under the Press License", "Licensed under the Apache License, Version 1.1", "Licensed under CC BY 3.0"]:
        assert licenses.find_licenses(text) == []
    assert licenses.find_licenses("Released under MIT License", min_coverage=1) == []


def test_repeated_notices_are_all_found():
    for t in licenses.TEMPLATES:
        for n in (2, 3):
            found = licenses.find_licenses("\n".join(["Some words.", *[t.text] * n, "More."]))
            assert [f[:2] for f in found] == [(t.license, 1.0)] * n, t.text


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "u", "same"), (5, "u", "same"), (2, "v", None), (3, None, ""), (4, "w", "ä\r\n\r\n" * 9), (None, "w", "z")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    packages = warc.write_packages(pages, str(tmp_path), package_bytes=300)
    got = {r["page_id"]: r for r in warc.inventory(packages).collect()}
    assert len(got) == 6
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload_bytes"]) == ("revisit", 5, 4)
    assert got[2]["refers_to"] == 3 and got[5]["record_type"] == "response" and got[4]["payload_bytes"] == 54
    assert got[1]["payload_digest"] == got[5]["payload_digest"]
    assert warc.inventory(warc.write_packages(pages.where("false"), str(tmp_path))).count() == 0


def test_records_have_the_headers_that_the_format_requires(spark, tmp_path):
    pages = warc.with_revisits(spark.createDataFrame([(1, "http://a/x y", "same"), (2, None, "same")], "page_id long, url string, html string"))
    packages = [r["package"] for r in warc.write_packages(pages, str(tmp_path)).collect()]
    records = {headers["warc-type"]: headers for uri in packages for headers, _ in warc.read_package(uri)}
    for headers in records.values():
        assert {"warc-record-id", "warc-date", "warc-type", "warc-target-uri", "content-length"} <= set(headers)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["warc-date"])
    assert records["revisit"]["warc-profile"].startswith("http://netpreserve.org/warc/1.1/revisit/")
    assert records["revisit"]["warc-refers-to"] == records["response"]["warc-record-id"]


def test_packages_with_other_names_and_gzipped_members_are_read(tmp_path):
    bodies = [b"first", "zwölf".encode() * 50]
    items = [gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(b), b)) for b in bodies]
    lines = ['!meta 0 {"format": "cdxj-gzip-1.0"}']
    lines += [f'com,example)/ 2026 {{"offset": "{at}", "length": "{len(item)}", "filename": "crawl-7.warc.gz"}}' for at, item in zip((0, len(items[0])), items)]
    path = str(tmp_path / "other.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}")
        package.writestr("archive/crawl-7.warc.gz", b"".join(items))
        package.writestr("indexes/crawl.cdx.gz", gzip.compress("\n".join(lines).encode()))
    assert [body for _, body in warc.read_package(path)] == bodies


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = str(tmp_path / "large.zip")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("a", "first" * 9)
        package.writestr("b", "second" * 9)
    store, inner = warc.open_store(path)
    with store.open_input_file(inner) as file:
        start, size = warc.members(file)["b"]
        assert file.read_at(size, start) == b"second" * 9


def test_a_head_ends_where_the_content_begins():
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x><p>No scripts</p></noscript><style>p {}</style>\n"
    for start in ("", "</head>", "<body>", "</head><body>"):
        assert [text for _, text in html_text.blocks(f"{head}{start}<article><p>One<p>Two</article>")] == ["One", "Two"]
        assert [text for _, text in html_text.blocks(f"{head}{start}<a href=x>Link</a> and text")] == ["Link and text"]
        assert [text for _, text in html_text.blocks(f"{head}{start}Bare <b>text</b>")] == ["Bare text"]


def test_any_markup_is_read():
    assert [text for _, text in html_text.blocks("<p>a<![foo[ b ]]><p>c<![ >d<![endif]-->e")] == ["a", "cde"]
    rng = random.Random(9)
    tokens = ["<", ">", "<!", "<![", "[", "]]>", "<!--", "-->", "<p", "</p>", "<div>", "</", "<head>", "<body>", "<b>", "&amp", "&#x", " ", "a", "=", '"', "'", "/", "?", "CDATA["]
    for _ in range(20_000):
        html_text.blocks("".join(rng.choices(tokens, k=12)))


def test_deep_pages_are_read_in_time(spark):
    model = html_text.train(["<article><p>One.</p></article><nav>Two</nav>"] * 2)
    started = time.monotonic()
    for page in ("<div>text " * 50_000, "<b>" * 50_000 + "<p>text</i>" * 50_000):
        assert len(html_text.blocks(page)) == 50_000
        html_text.extract(page, model)
    assert time.monotonic() - started < 60


def test_html_extraction(spark):
    def page(i):
        body = "".join(f"<p>Sentence {i} {k} of the\n story &amp; more.</p>" for k in range(4))
        return f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><article><h1>Title {i}</h1>{body}</article><footer>Legal</footer>"

    rows = [(i, "u", page(i)) for i in range(40)] + [(90, None, None), (91, "u", ""), (92, "u", "<p")]
    got = {r["page_id"]: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows) and got[90]["text"] == got[91]["text"] == ""
    want = ["Title 3", *(f"Sentence 3 {k} of the story & more." for k in range(4))]
    assert got[3]["text"] == "\n\n".join(want) and got[3]["n_chars"] == len(got[3]["text"])
