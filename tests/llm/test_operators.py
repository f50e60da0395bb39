"""Corpus operators against brute-force versions and known answers, on small built rows."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyflow.llm import (decontamination, language, main_text, mixing, near_copies, order_minhash, repeats, secrets,
                         surrogates, toxicity)

DOCS = "doc_id long, text string"


def words(count: int, seed: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and wordless texts, copies, near copies, a long text and shared passages."""
    base, shared = words(300, 1), words(60, 2)
    near = base[:150] + ["changed"] + base[151:]
    texts = [None, "", " \n ", "One", " ".join(base), " ".join(base), "\t".join(near), " ".join(words(40, 3) + shared),
             " ".join(shared + words(30, 4)), " ".join(shared[:49]), " ".join(["same"] * 200), " ".join(["same"] * 120),
             " ".join(words(6000, 5)), "Ünïcode " * 70]
    return [(i * 7 + 3, text) for i, text in enumerate(texts)]


def test_near_copies_equal_brute_force(spark, odd_docs):
    rows = near_copies.near_copies(spark.createDataFrame(odd_docs, DOCS).repartition(3), 4, 4).collect()

    def fingerprint(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in odd_docs}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_links_join_all_fingerprints_within_the_distance(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 62, 40)
    bits = np.unique(np.concatenate([centres, *(
        centres ^ (1 << rng.integers(0, 62, 40)) ^ (1 << rng.integers(0, 62, 40)) for _ in range(12))]))
    links = near_copies.link_fingerprints(spark.createDataFrame([(int(b),) for b in bits], "bits long"), 4).collect()

    def groups(pairs):
        head = {int(b): int(b) for b in bits}

        def top(x):
            while head[x] != x:
                x = head[x]
            return x
        for a, b in pairs:
            head[top(a)] = top(b)
        members = {}
        for b in head:
            members.setdefault(top(b), set()).add(b)
        return {frozenset(m) for m in members.values()}

    every = [(int(a), int(b)) for i, a in enumerate(bits) for b in bits[i + 1:] if (int(a) ^ int(b)).bit_count() <= 4]
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links)
    assert groups((r.a, r.b) for r in links) == groups(every)


def test_index_plan_spends_the_whole_budget():
    bits = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    for rows in (10, 10 ** 6, 10 ** 10):
        plan = near_copies.plan_index(bits, rows, 4)
        assert sum(threshold + 1 for _, threshold in plan) == 5
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_repeats_equal_brute_force(spark, odd_docs):
    rows = repeats.remove_repeats(spark.createDataFrame(odd_docs, DOCS).repartition(3), 50).collect()
    seen, expected = {}, {}
    for doc_id, text in sorted(odd_docs):
        tokens = (text or "").encode().split()
        gone = set()
        for i in range(len(tokens) - 49):
            if seen.setdefault(tuple(tokens[i:i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = b" ".join(t for i, t in enumerate(tokens) if i not in gone).decode()
        expected[doc_id] = (len(tokens), len(gone), kept)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_kept_windows_hold_the_minimum_of_every_run():
    hashes = np.random.default_rng(2).integers(0, 50, 400).astype(np.uint64)
    runs = [set(i + np.flatnonzero(hashes[i:i + 9] == hashes[i:i + 9].min())) for i in range(392)]
    assert set(repeats.kept_windows(hashes, 9).tolist()) == set().union(*runs)


def test_benchmark_items_equal_exact_containment(spark):
    item, short = words(30, 11), words(3, 12)
    items = [(1, " ".join(item)), (2, " ".join(item)), (3, " ".join(short)), (4, None), (5, ""), (None, " ".join(words(20, 13)))]
    long_text = words(5000, 14)
    docs = [(1, " ".join(long_text[:2500] + item + long_text[2500:]).upper()), (2, " ".join(item[:26])),
            (3, " ".join(item[:24])), (4, " ".join(short)), (5, None), (6, ""), (7, " ".join(words(20, 13)))]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    # 26 words hold 22 of 26 shingles, 24 words only 20.
    assert {(r.doc_id, r.item_id, round(r.containment, 3)) for r in found} == {
        (1, 1, 1.0), (1, 2, 1.0), (2, 1, 0.846), (2, 2, 0.846), (7, None, 1.0)}


def test_mix_meets_targets_and_cuts_texts(spark):
    docs = [(i, source, " ".join(words(i % 9 + 1, i)) + " ", "x") for source, start, count in
            (("a", 0, 90), ("b", 100, 40), ("ä", 200, 30), (None, 300, 5)) for i in range(start, start + count)]
    docs += [(999, "b", None, "x"), (1000, "empty", "", "x")]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, taken string")
    rows = mixing.mix_sources(table).collect()
    size = {d[0]: len((d[2] or "").split()) for d in docs}
    source = {d[0]: d[1] for d in docs}
    assert {r.doc_id: r["size"] for r in rows} == size
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    targets = {}
    for r in rows:
        targets.setdefault(source[r.doc_id], [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) <= 0.5 for target, taken in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(rows) == sorted(mixing.mix_sources(table.repartition(5)).collect())
    texts = mixing.mixed_texts(table)
    assert texts.columns == ["doc_id", "source", "text", "taken", "repeat"]
    taken = {}
    whole = {d[0]: d[2] for d in docs}
    for r in texts.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(r.text.split())
        assert whole[r.doc_id].startswith(r.text)
    assert taken == {r.doc_id: r.taken for r in rows if r.taken}


def test_mix_takes_rows_without_id_and_with_repeated_ids(spark):
    docs = [(None if i % 3 == 0 else i % 5, "ab"[i % 2], " ".join(words(i % 4 + 5, i))) for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").repartition(3)
    targets = {r.source_size: round(r.target) for r in mixing.mix_sources(table).collect()}
    found = mixing.mixed_texts(table).collect()
    for source in "ab":
        size = sum(len(text.split()) for _, s, text in docs if s == source)
        assert sum(len(r.text.split()) for r in found if r.source == source) == targets[size]
    assert any(r.doc_id is None for r in found) and len({(r.text, r.repeat) for r in found}) == len(found)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mixed_texts(table.repartition(5)).collect()))


# Made-up credentials: a token signed with nothing, and key containers of zeros.
SIGNED = ".".join(base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
                  for part in ({"alg": "none", "typ": "JWT"}, {"sub": "test"})) + ".c2lnbmVk"
CURVE_KEY = bytes([0x30, 0x25, 0x02, 0x01, 0x01, 0x04, 0x20]) + bytes(32)


def test_secrets_are_confirmed_by_structure():
    key = base64.b64encode(CURVE_KEY).decode()
    armoured = f"-----BEGIN EC PRIVATE KEY-----\n{key[:40]}\n{key[40:]}\n-----END EC PRIVATE KEY-----"
    kinds = lambda text: [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text)]
    assert kinds(f"é {SIGNED} {armoured}") == [(SIGNED, "signed"), (armoured, "key")]
    assert ("30" + CURVE_KEY.hex()[2:], "key") in kinds(f"x {CURVE_KEY.hex()} y")
    broken = base64.b64encode(CURVE_KEY[:1] + b"\x26" + CURVE_KEY[2:]).decode()
    assert kinds(f"{broken} eyJhbGci.abc.def {'M' * 60}") == []
    assert kinds('API_KEY: "abcdefghijkl" token=short AKIA' + "A" * 14) == [
        ('API_KEY: "abcdefghijkl', "assign"), ("AKIA" + "A" * 14, "access")]
    assert secrets.redact("a token=abcdefabcdefabcdef0 b") == "a <secret> b"
    assert secrets.redact("") == ""


# Made-up key material: containers filled with counted bytes.
WRAPPED_KEY = bytes([0x30, 0x81, 0xA0, 0x02, 0x01, 0x00, 0x30, 0x03, 0x06, 0x01, 0x2A, 0x04, 0x81, 0x95]) + bytes(range(149))
OPENSSH_KEY = b"openssh-key-v1\0" + b"".join(
    len(part).to_bytes(4) + part for part in (b"none", b"none", b"")) + (1).to_bytes(4) + b"".join(
    len(part).to_bytes(4) + part for part in (bytes(range(51)), bytes(range(140))))


@pytest.mark.parametrize("line_break", ["\n", "\r\n    ", r"\n", r"\r\n", r"\\n", " "])
@pytest.mark.parametrize("data", [WRAPPED_KEY, OPENSSH_KEY])
def test_keys_are_found_over_real_and_escaped_line_breaks(data, line_break):
    plain = base64.b64encode(data).decode()
    lines = [plain[i:i + 70] for i in range(0, len(plain), 70)]
    bare = line_break.join(lines)
    armoured = line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
    for key in (bare, armoured, armoured.replace("/", r"\/").replace("=", r"\u003d")):
        text = f'{{"k": "x{line_break}{key}{line_break}End of it"}}'
        assert [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text)] == [(key, "key")]


@pytest.mark.parametrize("line_break", ["\n", r"\n", " "])
def test_keys_are_found_behind_header_lines(line_break):
    # Made up: bytes that stand for an encrypted key, which can't be parsed.
    body = base64.b64encode(bytes(range(100, 196))).decode()
    key = line_break.join(["-----BEGIN RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF", "",
                           body[:64], body[64:], "-----END RSA PRIVATE KEY-----"])
    assert secrets.redact(f"a {key} b") == "a <secret> b"
    unknown = line_break.join(["-----BEGIN RSA PRIVATE KEY-----", body, "-----END RSA PRIVATE KEY-----"])
    assert secrets.redact(unknown) == unknown


def test_secret_spans_of_rows(spark):
    rows = secrets.scan_secrets(spark.createDataFrame([(1, None), (1, ""), (2, "é 0123456789abcdef")], DOCS)).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in rows) == [(1, []), (1, []), (2, [(2, 18, "hex")])]


PAGE = """<!DOCTYPE html><title>T</title><body><div id=menu><a href=1>Home</a></div><div class="cookie-notice">We use
cookies.</div><div class=content><h2>Big day</h2><p>First &eacute; text &lt;b&gt;  here.<p>Second <a href=x>linked</a>
part.<div class="related"><a>Other</a></div><p>Third.</div><div id="comments"><p>Great post!</div><script>x("</p>")
</script><form>Name <input></form><footer>(c)</footer>"""


def test_main_text():
    article = "Big day\nFirst é text <b> here.\nSecond linked part.\nThird."
    assert main_text.main_text(PAGE) == article
    assert main_text.main_text("<nav>Menu<article><h1>A</h1><p>b</article><p>Other") == "A\nb"
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>x")] == [""] * 4


def test_main_text_of_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, "")], "page_id long, url string, html string")
    assert [r.text[:7] for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == ["Big day", "", ""]


def test_languages_are_learned_from_labelled_rows(spark):
    texts = {"aa": "abra kadabra simsala bim", "bb": "lorem ipsum dolor amet"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(texts[lang].split()) for _ in range(30)), lang)
            for i in range(60) for lang in [["aa", "bb"][i % 2]]] + [(100, None, "aa"), (101, "lorem", None)]
    filters = language.learn_languages(spark.createDataFrame(rows, DOCS + ", lang string"))
    asked = [(1, "KADABRA!! simsala"), (2, "dolor ipsum " * 300_000), (3, None), (3, "123 !"), (4, "")]
    found = language.predict_languages(spark.createDataFrame(asked, DOCS), filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.learn_languages(spark.createDataFrame([], DOCS + ", lang string"))
    assert nothing.predict("lorem") == ("und", 0.0)


def test_toxicity_is_learned_from_labelled_rows(spark):
    rows = [(i, " ".join(words(80, i) + ["vilebeast", "foulgrub"] * (i % 4 == 0) + words(60, i + 5000))) for i in range(900)]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [(2000, 1), (3, None)]
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, marks)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()}
    right = sum((score >= 0.3) == (i % 4 == 0) for i, score in found.items())
    assert right >= 0.9 * len(found)
    blank = toxicity.learn_toxicity(docs, marks.limit(0))
    assert blank.score(None) == blank.score("a b") == 0.5


def test_order_minhash_follows_order_and_repeats(spark):
    text = words(2000, 21)
    rows = [(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(text[1000:] + text[:1000])),
            (4, " ".join(text[:1900] + words(100, 22))), (5, " ".join(words(2000, 23))), (6, None), (7, "a"),
            (8, "a a a a"), (9, "a a a a a a a a a a a")]
    prints = order_minhash.with_fingerprint(spark.createDataFrame(rows, DOCS), "text", "own")
    pairs = prints.alias("a").join(prints.alias("b")).select(
        "a.doc_id", "b.doc_id", order_minhash.likeness("a.own", "b.own")).collect()
    like = {(a, b): value for a, b, value in pairs}
    assert like[1, 2] == 1 and like[6, 6] == 1 and like[6, 7] == 0 and like[8, 9] < 1
    assert like[1, 5] < 0.05 < 0.2 < like[1, 3] < 0.8 and like[1, 4] > 0.7


def ring_fingerprint(text: str | None) -> list[tuple[int, tuple]]:
    """Each slot with its ordered pair of k-mers, found by walking the ring from each slot.

    For texts without words of over 30 letters or neighbouring words of one letter.
    """
    xx = lambda value, seed: xxhash.xxh64(value, seed=seed).intdigest()
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    parts, seen, ring = (text or "").split(), {}, []
    for place, word in enumerate(parts):
        hashed = xx(word.encode(), 42)
        if place + 1 < len(parts):
            hashed = xx(parts[place + 1].encode(), hashed)
        top = signed(hashed) >> 31
        number = seen[top] = seen.get(top, -1) + 1
        if number:
            # Spark hashes numbers of 8 and 4 bytes as such; an int counts as 4.
            top = signed(xx(number.to_bytes(4, "little"), xx((top % (1 << 64)).to_bytes(8, "little"), 42))) >> 31
        ring.append((top, place))
    ring.sort()
    found = []
    for slot in range(64 if ring else 0):
        start = next((i for i, (top, _) in enumerate(ring) if (top >> 27) + 32 >= slot), 0)
        pair = sorted((ring[start], ring[(start + 1) % len(ring)]), key=lambda kmer: kmer[1])
        hashed = 42
        for top, _ in pair:
            hashed = xx((top % (1 << 64)).to_bytes(8, "little"), hashed)
        found.append(slot << 16 | hashed & 0xFFFF)
    return found


def test_fingerprints_equal_a_walk_around_the_ring(spark, odd_docs):
    rows = order_minhash.with_fingerprint(spark.createDataFrame(odd_docs, DOCS), "text", "own").collect()
    assert [r.own for r in rows] == [ring_fingerprint(r.text) for r in rows]


def test_fingerprints_of_short_texts_and_texts_without_spaces(spark):
    rng, rows = random.Random(8), []
    for n in range(60):
        short, run = words(30, 100 + n), "".join(rng.choice("abcdefghijklmnopqrstuvwxyz漢字仮名😀") for _ in range(400))
        rows.append((" ".join(short), " ".join(short[15:] + short[:15]), run, run[:-5] + "vwxyz", "xy" + run, run[::-1]))
    docs = spark.createDataFrame(rows, "short string, moved string, run string, tail string, head string, other string")
    for column in docs.columns:
        docs = order_minhash.with_fingerprint(docs, column, f"{column}_print")
    mean = docs.agg(*(F.avg(order_minhash.likeness(f"{a}_print", f"{b}_print")) for a, b in (
        ("short", "moved"), ("run", "tail"), ("run", "head"), ("run", "other")))).first()
    # Half of all pairs keep their order. Three of 30 k-mers touch the cut or an end, and about a quarter of the pairs
    # that are left take one of these in: some 0.36 in all.
    assert 0.3 < mean[0] < 0.45 and min(mean[1:3]) > 0.7 and mean[3] < 0.1


def test_next_document_is_the_next_smaller_id(spark):
    ids = [-5, 0, 3, 999, 1000, 5000, 2_000_000, 2_000_001]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], DOCS)
    found = {r.doc_id: r.after for r in order_minhash.with_next(docs, {"text": "after"}).collect()}
    assert found == {i: f"t{ids[k - 1]}" for k, i in enumerate(ids)}


# Made-up people, addresses and numbers.
PRIVATE = [(1, "Mrs. Anna Smith, a.b@x.example.com, +1 (017) 555-7713; Mr. Smith, 10.0.0.1, 4111 1111 1111 1111."),
           (1, "A.B@mail.example.org г-н Иван Петров"), (2, None), (3, ""), (4, "Nothing 2026-01-02 here."), (4, "a.b@x.example.com")]


def test_surrogates_keep_format_and_identity(spark):
    docs = spark.createDataFrame(PRIVATE, DOCS).selectExpr("doc_id", "text", "1 AS kind")
    rows = surrogates.replace_personal_data(docs, "secret").collect()
    texts = [r.text for r in rows]
    long = next(t for t in texts if t and t.startswith("Mrs"))
    match = re.fullmatch(r"Mrs\. (\w+) (\w+), (\S+@\S+\.com), \+1 \(\d{3}\) \d{3}-\d{4}; Mr\. (\w+), "
                         r"(\d+\.){3}\d+, \d{4} \d{4} \d{4} \d{4}\.", long)
    assert match and match[1].startswith(tuple(surrogates.NAMES["Latin"]["female"])) and match[2] == match[4] != "Smith"
    assert match[3] in texts and None in texts and "" in texts and PRIVATE[4][1] in texts
    assert re.search(r"г-н \w+ \w+$", next(t for t in texts if t and "г-н" in t)) and not any("Петров" in t for t in texts if t)
    assert sorted(r.n_replaced for r in rows) == [0, 0, 0, 1, 2, 6]
    other = surrogates.replace_personal_data(docs, "other").collect()
    assert long not in [r.text for r in other]


def test_all_parts_and_untitled_mentions_of_names_are_replaced(spark):
    # Made-up people.
    texts = ["Mrs Anna Smith called. Smith said that Anna's car is Smith's.", "Mr John Paul Smith The one. The man and the dog.",
             "Frau Prof. Dr. Weber, Dr Jan van Dyke O'Brien; O'Brien left.", "Smith and Anna are untitled here."]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = sorted(surrogates.replace_personal_data(docs, "k").collect())
    first = re.fullmatch(r"Mrs (\w+) (\w+) called\. (\w+) said that (\w+)'s car is (\w+)'s\.", rows[0].text)
    assert first[1] == first[4] != "Anna" and first[2] == first[3] == first[5] != "Smith" and rows[0].n_replaced == 4
    assert not re.search("John|Paul|Smith", rows[1].text) and rows[1].text.endswith(" one. The man and the dog.")
    third = re.fullmatch(r"Frau Prof\. Dr\. (\w+), Dr (\w+) van (\w+) (\w+); (\w+) left\.", rows[2].text)
    assert third[4] == third[5] and not {"Weber", "Jan", "Dyke"} & set(third.groups())
    assert rows[3].text == texts[3] and rows[3].n_replaced == 0


def test_many_names_stay_distinct(spark):
    people = [("family", f"Name{chr(97 + i // 26)}{chr(97 + i % 26)}") for i in range(300)]
    found = surrogates.assign_surrogates(spark.createDataFrame(people, "kind string, value string"), "k").collect()
    assert len({r.surrogate for r in found}) == 300


def test_operators_accept_empty_tables(spark):
    none = spark.createDataFrame([], DOCS + ", source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_copies.near_copies(none, 4, 4), repeats.remove_repeats(none), mixing.mix_sources(none),
                   mixing.mixed_texts(none), decontamination.find_benchmark_items(none, items), secrets.scan_secrets(none),
                   surrogates.replace_personal_data(none, "k"), order_minhash.with_next(none, {"text": "after"})):
        assert result.count() == 0


def test_secret_digest(spark, sf0001):
    row = secrets.document_secrets(spark, sf0001).where("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_address_surrogates_keep_script_and_never_run_out(spark):
    # Made-up addresses: all one-letter names at two hosts that are as short, and one in Cyrillic.
    short = [("email", f"{name}@{host}.com") for host in "xy" for name in "abcdefghijklmnopqrstuvwxyz"]
    people = spark.createDataFrame(short + [("email", "иван@почта.рф")], "kind string, value string")
    found = {r.value: r.surrogate for r in surrogates.assign_surrogates(people, "k").collect()}
    assert len(set(found.values())) == 53 and not set(found) & set(found.values())
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.рф", found["иван@почта.рф"])


def test_signs_that_are_no_letters_have_no_language():
    filters = language.LanguageFilters.build({"en": [1, 2, 3]})
    assert filters.predict("12 ² ½ _ !") == (language.UNKNOWN, 0.0) and filters.predict("é")[0] == "en"
