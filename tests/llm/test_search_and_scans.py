"""Vector search, url rules, licence notices and WARC records against plain versions."""

import gzip
import random
import re
import textwrap
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldops.llm.licences import DENIALS, EXTENDED, MIN_DICE, TELLING, TEMPLATES, scan_licences
from fieldops.llm.url_rules import RuleFile, digest_array, host_of, path_of, url_judge
from fieldops.llm.vector_search import scaled, top_k
from fieldops.llm.warc_derivatives import derive, derive_records, digest, readable_text, serialized
from made_up import ODD_TEXTS, documents, prose


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = [[int(x) for x in v] for v in rng.integers(-40, 40, (700, 6))]
    vectors[100:200] = [vectors[0]] * 100      # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(700, None), (701, []), (702, [1, None, 2, 3, 4, 5]), (703, [1, 2])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = np.array(vectors) @ np.array(vectors).T
    for q in range(0, 700, 50):
        best = sorted((-s, i) for i, s in enumerate(scores[q].tolist()) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]
    assert set(got) == set(range(0, 700, 50))


def test_few_candidates_and_odd_components(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 0.0]), (2, [float("nan"), 0.0]), (3, [None, 1.0]), (4, None), (1, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", scaled(F.col("e")).alias("vector"))
    assert [tuple(r) for r in top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 128 * 256)]
    assert top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "b.net/e": "allow"}
URLS = ["http://Example.COM/en/1?x=/fr/", "https://www.example.com/en/", "https://a.www.example.com/en/x", "http://x.net/es/1",
        "http://b.net/es/1", "http://notexample.com/en/1", "http://example.com", "http://example.com?u=http://x.net/es/",
        "ftp://net/es/#a", "no scheme", "", None, "://", "http://ünï.net/es/é", "http://x.org/" + "long/" * 5000]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if path.startswith(r[r.index("/"):])
            and (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")]))]
    rule = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_url_verdicts(spark):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    judge = url_judge(spark, RULES)
    parts = urls.select("url", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    for r in parts.withColumn("found", judge("host", "path")).collect():
        assert (r.host, r.path, *r.found) == plain_verdict(r.url)
    with pytest.raises(ValueError):
        url_judge(spark, {"example.com": "block"})


def test_collisions_are_confirmed_by_the_string(tmp_path, monkeypatch):
    monkeypatch.setattr("xxhash.xxh64_intdigest", lambda data: 7)
    path = tmp_path / "rules"
    path.write_bytes(digest_array(RULES))
    rules = RuleFile(str(path))
    assert [rules.rule(i).decode() if i >= 0 else None for i in rules.find([b"com/", b"org/", b"net/es/"])] \
        == ["com/", None, "net/es/"]
    path = tmp_path / "none"
    path.write_bytes(digest_array({}))
    assert RuleFile(str(path)).judge(["a.com"], ["/"]).values.tolist() == [[None, "allow"]]


def test_licence_notices(spark):
    notices = {"Released under the MIT License.": "MIT", "licensed under  CC BY-NC 4.0": "CC-BY-NC-4.0",
               "Licensed under the Apache License, Version 2.0!": "Apache-2.0", "All rights reserved.": "proprietary"}
    texts = [prose("en", 100, i) + "\n" + notice for i, notice in enumerate(notices)]
    split = "This work is licensed under the GNU\nGeneral Public License, version 3"
    within = "\n\n".join([prose("en", 80, 60), "# " + split.replace("\n", "\n#  "), "***", prose("en", 80, 61)])
    clean = [prose("en", 200, 50), "The licence of the driver was released.", *ODD_TEXTS]
    rows = sorted(scan_licences(documents(spark, texts + [split, within] + clean)).collect())
    assert [r.licence for r in rows[:6]] == [*notices.values(), "GPL-3.0", "GPL-3.0"]
    assert [r.n_notices for r in rows[:6]] == [1] * 6
    assert all(r.licence is None and r.licences == [] and r.n_notices == 0 for r in rows[6:])


def test_licence_notices_amid_prose(spark):
    grant = next(w for name, w in TEMPLATES if name == "MIT" and "sublicense" in w)
    full = {name: w for name, w in TEMPLATES if "any later version" in w or name == "ISC"}
    texts = {"MIT": grant, "proprietary": "Copyright (c) 2024 X. All rights reserved.", **full}
    amid = [f"{prose('en', 30, i)} {text} {prose('en', 30, 90 + i)}".replace("\n", " ") for i, text in enumerate(texts.values())]
    wrapped = "\n".join(textwrap.wrap(grant, 60))
    rows = sorted(scan_licences(documents(spark, [*amid, *texts.values(), wrapped])).collect())
    assert len(full) == 6 and "BSD-2-Clause" not in full
    assert [r.licences for r in rows] == [[name] for name in [*texts, *texts, "MIT"]]


BSD = ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:""", """1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.""", """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.""",
       """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
       """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES
ARE DISCLAIMED."""]
CREATIVE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
ALIKE = {
    CREATIVE.format(""): "CC-BY-4.0", CREATIVE.format("-ShareAlike"): "CC-BY-SA-4.0",
    CREATIVE.format("-NonCommercial"): "CC-BY-NC-4.0", CREATIVE.format("-Non Commercial"): None,
    CREATIVE.format("-NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
    CREATIVE.format("-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0", CREATIVE.format("-NoDerivatives"): "CC-BY-ND-4.0",
    CREATIVE.format("").replace(" is ", " is not "): None, CREATIVE.format("").replace("4.0", "3.0"): None,
    "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
    "It was not released under the MIT License": None,
    BSD[0]: None, "\n\n".join(BSD): "BSD-3-Clause", "\n\n".join(BSD[:3] + BSD[4:]): "BSD-2-Clause",
}


def test_notices_that_differ_in_a_word(spark):
    amid = [f"{prose('en', 30, i)}\n\n{text}\n\n{prose('en', 30, 50 + i)}" for i, text in enumerate(ALIKE)]
    rows = sorted(scan_licences(documents(spark, [*ALIKE, *amid])).collect())
    wanted = [[licence] if licence else [] for licence in ALIKE.values()]
    assert [r.licences for r in rows] == wanted * 2


def plain_licences(text):
    """Licences by every run of words as long as a template, without any shortcut."""
    words, found = re.findall(r"[^\W_]+", text.lower()), set()
    for licence, wording in TEMPLATES:
        own = re.findall(r"[^\W_]+", wording.lower())
        pairs = set(zip(own, own[1:]))
        for at in range(len(words) - len(own) + 1):
            run = words[at:at + len(own)]
            have = set(zip(run, run[1:]))
            if (len(have & pairs) >= MIN_DICE * (len(own) - 1) and all(p in have for p in pairs if p[1][0].isdigit())
                    and set(TELLING) & set(own) == set(TELLING) & set(run) and not {*words[max(0, at - 1):at]} & set(DENIALS)):
                found.add(licence)
    return sorted(found - {a for a, b in EXTENDED.items() if b in found})


def test_mixes_of_notices_and_prose_match_a_plain_search(spark):
    rng = random.Random(4)
    texts = []
    for i in range(60):
        parts = [prose("en", rng.randint(1, 40), i), *rng.sample([w for _, w in TEMPLATES], rng.randint(0, 2)), prose("es", 20, i)]
        texts.append(rng.choice([" ", "\n", "\n\n"]).join(parts))
    rows = sorted(scan_licences(documents(spark, texts)).collect())
    assert [r.licences for r in rows] == [plain_licences(t) for t in texts]
    assert sum(map(bool, map(plain_licences, texts))) > 20


PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t='</p>';</script>"
        "<h1>Head</h1><p>One <b>bold</b> word<br>next &lt;line&gt;</p><!-- gone --></body></html>")


def test_warc_records_round_trip(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-From: there\r\n\r\n" + PAGE.encode()
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://x/", "WARC-Date": "D"}
    rows = [(1, source, http), (2, source, image), (3, {"WARC-Type": "request"}, http), (4, None, None),
            (5, {"WARC-Type": "response"}, None)]
    found = derive_records(spark.createDataFrame(rows, "source_id long, headers map<string,string>, block binary")).collect()
    assert [(r.source_id, r.headers["WARC-Type"]) for r in found] == [
        (1, "metadata"), (1, "conversion"), (2, "metadata"), (5, "metadata"), (5, "conversion")]
    for r in found:
        head, _, rest = serialized(r.headers, bytes(r.block)).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert fields == r.headers and rest[:int(fields["Content-Length"])] == r.block
        assert fields["WARC-Block-Digest"] == digest(bytes(r.block))
    about, text = found[0], found[1]
    assert text.headers["WARC-Refers-To"] == about.headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert about.headers["WARC-Record-ID"] != text.headers["WARC-Record-ID"]
    assert bytes(text.block).decode() == "A & B\nHead\nOne bold word\nnext <line>"
    assert "http-header-x-from: there\r\n" in bytes(about.block).decode() and "title: A & B" in bytes(about.block).decode()
    assert digest(PAGE.encode()) in bytes(about.block).decode()


def test_readable_text_of_broken_pages():
    assert readable_text("") == "" and readable_text("<p>a<p>b<") == "a\nb<" and readable_text("1 < 2") == "1 < 2"


@pytest.mark.parametrize("unclosed", ["<script> ", "<!-- ", "<a ", "<title>", "<svg <style>", "&lt;", "</p"])
def test_long_broken_pages_take_seconds(unclosed):
    page = unclosed * (5_000_000 // len(unclosed))
    started = time.process_time()
    derive({}, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page.encode())
    small = b"1\r\nx\r\n" * 700_000 + b"0\r\n\r\n"
    derive({}, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + small)
    derive({}, b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"x") * 50_000)
    assert time.process_time() - started < 30


def test_hidden_elements_end_where_they_are_closed():
    assert readable_text("a<script>b</script >c<STYLE>d</style>e<!-- <script> -->f<script>g") == "a c e fg"
    assert readable_text("a<style>b</script>c<!--d<style>e</style>f") == "a f"


def test_charset_of_the_page_itself():
    def text(kind, page):
        found = derive({}, f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n\r\n".encode() + page)
        return found[1][1].decode()
    page = "<head><meta name=x><meta charset='windows-1251'></head>Привет".encode("windows-1251")
    assert text("text/html", page) == "Привет"
    old = "<meta http-equiv=Content-Type content='text/html; charset=ISO-8859-1'>é".encode("latin-1")
    assert text("text/html", old) == "é" and text("text/html; charset=latin-1", page) != "Привет"
    assert text("text/html", "<meta charset=made-up>é".encode()) == "é"


def test_content_codings():
    text = " ".join(str(i * i) for i in range(5000))
    packed = gzip.compress(text.encode())
    damaged = packed[:6000] + b"\xff" * 400       # made up for this test

    def conversion(coding, payload):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: {coding}\r\n\r\n".encode() + payload
        return [block.decode() for headers, block in derive({}, http) if headers["WARC-Type"] == "conversion"]

    assert conversion("gzip", packed + gzip.compress(b" more")) == [text + " more"]
    assert conversion("deflate", zlib.compress(text.encode())) == [text]
    assert conversion("deflate", zlib.compress(text.encode(), wbits=-15)) == [text]
    assert conversion("gzip", damaged)[0][:8000] == text[:8000]
    assert conversion("br", b"\x0b\x02\x80text\x03") == []
