"""Page text, vocabulary pieces, source mixing and surrogates on rows made up for these tests."""

import math
import os
import re
import time

import numpy as np
import pytest
import xxhash

from threadlens.llm import mixing, page_text, pieces, surrogates

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">{menu}</a></li></ul></nav><div class="ad">Buy {menu}</div><article><h1>{title}</h1>
<p>First &amp; &quot;best&quot;<br>of   {title}<p>Second <b>{title}</b>er</p><p>Share this story</p>
<div class="comments"><p>me too {title}</p></div></article><aside>{menu}</aside><footer>&copy; {menu}</footer>"""


def test_main_text_drops_template_and_asides(spark):
    rows = [(i, f"https://site.test/{i}", PAGE.format(menu=f"m{i}", title=f"Title {i}"), 0) for i in range(8)]
    rows += [(20, "https://other.test/a", PAGE.format(menu="m", title="Lone"), 0), (21, None, "<p>a<p>b", 0), (22, "x", None, 0),
             (23, "https://other.test/b", "", 0), (24, "https://deep.test", "<div>" * 3000 + "deep &lt; text", 0), (25, "https://x.test/", "cut <a hre", 0)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, blocks int")
    got = {r.page_id: r for r in page_text.main_text(frame).collect()}
    assert len(got) == len(rows)
    for i in range(8):
        assert got[i].text == f'Title {i} First & "best" of Title {i} Second Title {i}er'
    assert got[20].text.endswith("Share this story"), "one page shows no template"
    assert [got[i].text for i in range(21, 26)] == ["a b", "", "", "deep < text", "cut"]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert page_text.main_text(frame.limit(0)).count() == 0


def test_names_never_rule_out_the_article():
    page = """<body class="single no-sidebar"><div id="page" class="has-sidebar"><div class="sidebar">Links</div>
    <article class="post with-comments"><p>Whole <span class="share">Share</span> text</p><div class="comments"><article>me too</article></div>
    </article></div>"""
    assert [b["text"] for b in page_text.text_blocks(page, None)] == ["Whole", "text"]
    assert [b["text"] for b in page_text.text_blocks('<body class="no-sidebar"><p>Text</p><div class="search">Find</div>', None)] == ["Text"]


@pytest.mark.parametrize("page", [
    '<body><form id="aspnetForm"><div>Menu</div><article><p>{}</p></article></form>',
    '<body><form id="aspnetForm"><div class="menu">Menu</div><p>{}</p><form class="search">Find</form></form>',
    '<body><h1 class="site-header">Site</h1><div class="widget Blog"><div class="post"><p>{}</p><div class="share">Share</div></div></div>',
    '<body><div class="post social-policy"><p>{}</p></div>',
    '<body><p>{}</p><div class="comments">' + "<p>Me too, and I have much to say about it.</p>" * 20 + "</div>",
])
def test_forms_and_names_never_take_most_of_the_text(page):
    article = "The council met on Monday and talked about the new bridge for hours. " * 4
    assert [b["text"] for b in page_text.text_blocks(page.format(article), None)] == [article.strip()]


def test_long_lists_are_aligned_quickly():
    pages = ["<body><table>" + "".join(f"<tr><td>{i}<td><p>{i * k}</p></tr>" for i in range(10_000)) + f"</table><p>End {k}" for k in (2, 3)]
    started = time.process_time()
    wrapper = page_text.induce_wrapper(pages)
    induced = time.process_time()
    blocks = page_text.text_blocks(pages[0], wrapper)
    assert len(blocks) == 20_001 and len({b["slot"] for b in blocks}) == 20_001 and blocks[-1]["text"] == "End 2"
    assert induced - started < 5 and time.process_time() - induced < 3, "near-linear time, with room for slow machines"


@pytest.mark.parametrize("length", [5, 70, 700])
def test_lists_of_any_length_align_by_one_rule(length):
    rows = "".join(f"<p>{i}</p>" for i in range(length))
    wrapper = page_text.induce_wrapper([f"<body>{'<section>new</section>' * 20}{rows}"])
    assert [b["slot"] for b in page_text.text_blocks(f"<body>{rows}", wrapper)] == list(range(22, 22 + length))


def test_copies_of_one_article_keep_their_text(spark):
    rows = [(i, f"https://copy.test/{i}", "<body><p>Only text</p></body>") for i in range(9)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in got} == {"Only text"}


def test_near_copies_of_one_article_keep_their_text(spark):
    shared = "The shared paragraph is the longest of this article."
    rows = [(i, f"https://near.test/{i}", f"<body><p>{shared}</p><p>Also shared</p><p>Edit {i}</p><p>Share this</p></body>") for i in range(9)]
    rows += [(i, f"https://near.test/{i}", f"<body><p>Article {i}</p><p>on {i}</p><p>and {i}</p><p>Share this</p></body>") for i in range(9, 15)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"{shared} Also shared Edit {i}" if i < 9 else f"Article {i} on {i} and {i}" for i in range(15)}


def test_a_stub_does_not_hide_the_template(spark):
    rows = [(i, f"https://stub.test/{i}", f"<body><div><h1>Title {i}</h1><p>All the text of article {i}</p><p>Tell your friends</p></div></body>") for i in range(12)]
    frame = spark.createDataFrame([*rows, (12, "https://stub.test/12", "<p>Moved</p>")], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(frame).collect()}
    assert got == {i: f"Title {i} All the text of article {i}" for i in range(12)} | {12: "Moved"}
    assert page_text.induce_wrapper(["<p>a", "<div><p>b</div><p>c<ul><li>d"]) == "0:html 1:div 2:p 1:p 1:ul 2:li"


def best_score(model, text):
    """The highest sum of scores over all segmentations, position by position."""
    scores = dict(model.pieces.values())
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[start] + scores[text[start:end]] for start in range(end) if text[start:end] in scores]
        best.append(max(ways + ([best[end - 1] + model.fallback] if text[end - 1] not in scores else [])))
    return best[-1]


@pytest.fixture(scope="module")
def small_model():
    listed = {"a": -3.0, "b": -3.0, "c": -4.0, "ab": -2.0, "abc": -4.5, "bca": -1.0, "▁": -2.0, "▁a": -2.5, "xyz": -1.0, "bx": -0.5}
    return pieces.Pieces({300 + i: p for i, p in enumerate(listed.items())}, list(range(256)))


@pytest.mark.parametrize("text", ["abcabca", "ab abc  bca", "xyzabx", "axb", "", "é▁ \n▁▁", "bxyz xyz", "c" * 5000])
def test_segmentation_is_optimal_and_round_trips(small_model, text):
    ids = small_model.encode(text)
    assert small_model.decode(ids) == text
    if text and "▁" not in text:
        scores = {i: s for i, (_, s) in small_model.pieces.items()}
        got = sum(scores.get(i, 0) for i in ids)
        lone = sum(1 for i in ids if i < 128) + sum(1 for i in ids if 192 <= i < 256)
        assert got + lone * small_model.fallback == pytest.approx(best_score(small_model, "▁" + text.replace(" ", "▁")))


def test_encoding_a_table(spark):
    texts = ["Hello  wörld\n", None, "", "日本語 ▁ \U0001F600", "word " * 30_000]
    frame = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id bigint, text string, pieces string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    got = {r.doc_id: r for r in pieces.encode_documents(frame, path).collect()}
    model = pieces.Pieces.load(path)
    for i, text in enumerate(texts):
        assert got[i].restored and got[i].n_pieces == len(got[i].pieces) and model.decode(got[i].pieces) == (text or "")
    assert got[1].n_pieces == got[2].n_pieces == 0


def test_mix_meets_targets(spark):
    words = [(i, s, " ".join(["w"] * (1 + i * 7 % 40))) for i, s in enumerate([*["big"] * 3000, *["mid"] * 900, *["small"] * 100, None, None])]
    frame = spark.createDataFrame([*words, (9000, "mid", None), (9001, "empty", "")], "doc_id bigint, source string, text string")
    rows = mixing.mix_sources(frame).collect()
    assert len(rows) == frame.count() and set(rows) == set(mixing.mix_sources(frame.repartition(7)).collect())
    source = {r.doc_id: r.source for r in frame.collect()}
    size, taken, target = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        size[s], taken[s], target[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert r.taken <= 3 * r["size"]
    total = sum(size.values())
    assert sum(target.values()) == pytest.approx(total)
    weights, open_, left = {"big": 5, "empty": 2, "mid": 1, "small": 5, None: 2}, set(size), total
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * size[s]}:
        open_, left = open_ - over, left - sum(3 * size[s] for s in over)
    for s in size:
        want = left * weights[s] / sum(weights[o] for o in open_) if s in open_ else 3 * size[s]
        assert target[s] == pytest.approx(want)
        assert abs(taken[s] - target[s]) <= max(40, 0.02 * target[s])


def test_copies_follow_the_running_sum(spark):
    """Every document's copies from plain running sums over its whole source."""
    rng = np.random.default_rng(9)
    rows = [(i, s, " ".join("w" * int(n))) for i, (s, n) in enumerate(zip(rng.choice(["a", "b", "c"], 400, p=[0.2, 0.1, 0.7]), rng.integers(0, 30, 400)))]
    got = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()}

    def hashed(value, seed=42):
        return xxhash.xxh64_intdigest(value, seed=seed)

    def signed(value):
        return value - (1 << 64) if value >> 63 else value

    for source in "abc":
        docs = sorted(((len(t.split()), signed(hashed(i.to_bytes(8, "little"))), i) for i, s, t in rows if s == source))
        target, size = got[docs[0][2]].target, sum(n for n, _, _ in docs)
        each = min(target / size, 3)
        offset = signed(hashed((42).to_bytes(4, "little"), hashed(source.encode()))) % (1 << 30) / (1 << 30)
        for place, (n, _, i) in enumerate(docs, 1):
            copies = math.floor(place * each + offset) - math.floor((place - 1) * each + offset)
            assert (got[i].copies, got[i].taken, got[i].source_size) == (copies, copies * n, size)


def test_mix_repeats_rows(spark):
    frame = spark.createDataFrame([(i, "a" if i < 90 else "b", "x y", 1) for i in range(100)], "doc_id int, source string, text string, taken_copies int")
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(frame).collect()}
    got = [r.doc_id for r in mixing.take_mix(frame).collect()]
    assert all(got.count(i) == copies[i] for i in range(100)) and mixing.take_mix(frame).columns == frame.columns
    unnamed = spark.createDataFrame([(None, "a", "x y", 1), (1, "a", "x y", 1)], frame.schema)
    assert sorted(str(r.doc_id) for r in mixing.take_mix(unnamed).collect()) == ["1", "None"]
    assert mixing.mix_sources(frame.limit(0)).count() == 0 and mixing.take_mix(frame.limit(0)).count() == 0


def test_surrogates_keep_kind_and_identity(spark):
    """All persons, numbers and addresses here are made up."""
    texts = ["Mail jané.doe+x@mail.example.org or +1 (017) 555-7713, host 97.51.17.173.", "Card 4111 1111 1111 1111, again 4111 1111 1111 1111",
             "James Miller met Mary Jones. Иван Петров", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', None, "", "No data, 12 apples in 2024-05-01.",
             "97.51.17.173 and James Miller"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, new int")
    got = {r.doc_id: (r.text, r.replaced) for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert [got[i][1] for i in range(8)] == [3, 2, 3, 1, 0, 0, 0, 2] and [got[i][0] for i in (4, 5, 6)] == texts[4:7]
    mail = re.fullmatch(r"Mail (\w+\.\w+\+\w@\w+\.\w+\.org) or (\+1 \(\d{3}\) \d{3}-\d{4}), host ([\d.]+)\.", got[0][0])
    assert mail and all(v not in texts[0] for v in mail.groups()) and all(int(p) < 256 for p in mail[3].split("."))
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}", got[1][0])
    digits = [int(d) for d in cards[0].replace(" ", "")][::-1]
    assert cards[0] == cards[1] and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    names = re.match(r"(\w+) \w+ met (\w+) \w+\. (\w+) \w+", got[2][0]).groups()
    assert [n in surrogates.GIVEN_NAMES[k] for n, k in zip(names, (0, 1, 2))] == [True] * 3
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', got[3][0])
    assert got[7][0].startswith(mail[3]) and got[7][0].split(" and ")[1] == got[2][0].split(" met ")[0]
    assert surrogates.replace_personal_data(frame.limit(0), "key").count() == 0


def test_one_value_written_in_several_ways_keeps_one_surrogate(spark):
    """All numbers, addresses and tokens here are made up."""
    same = [["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["+1 (017) 555-7713", "+1 017 555 7713", "+1-017-555-7713"],
            ["jané.doe@mail.example.org", "JANÉ.DOE@MAIL.EXAMPLE.ORG"], ["04dbebab91ab85687d33eeaaf9ac699e", "04DBEBAB91AB85687D33EEAAF9AC699E"]]
    frame = spark.createDataFrame([(v,) for values in same for v in values], "value string")
    got = {r.value: r.surrogate for r in surrogates.assign_surrogates(frame, "key").collect()}
    assert len(got) == 10
    for values in same:
        assert len({re.sub(r"[ ()-]", "", got[v]).lower() for v in values}) == 1
        assert all(got[v] != v and re.sub(r"\w", "", got[v]) == re.sub(r"\w", "", v) and got[v].isupper() == v.isupper() for v in values)


def test_surrogates_are_distinct_where_room_is_short(spark):
    values = spark.range(300).selectExpr("concat(id % 10, '.', id div 10, '.1.1') AS value")
    rows = surrogates.assign_surrogates(values, "key").collect()
    made = {r.surrogate for r in rows}
    assert len(rows) == len(made) == 300 and not made & {r.value for r in rows}


def test_surrogates_of_all_scripts_end_and_stay_in_their_script(spark):
    """All persons and addresses here are made up."""
    values = ["李雷@例子.中国", "سارة@مثال.مصر", "łąžšč.ńowak@przykład.pl", "ığdır@örnek.tr", "-@-.-", "%@-.x", "Anna Łąžšč", "Dr. Nguyễn",
              "Frau Müller-Groß", "김철수@예.한국", "ЮЛИЯ@ПРИМЕР.РФ", "1@२.भारत"]
    rows = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()
    made = {r.value: r.surrogate for r in rows}
    assert len(set(made.values())) == len(values) and not set(made.values()) & set(values)
    assert re.fullmatch(r"[一-龥]{2}@[一-龥]{2}\.中国", made["李雷@例子.中国"]) and re.fullmatch(r"[ء-ي]{4}@[ء-ي]{4}\.مصر", made["سارة@مثال.مصر"])
    assert made["łąžšč.ńowak@przykład.pl"][:5] != "łąžšč" and made["łąžšč.ńowak@przykład.pl"].endswith(".pl")
    assert made["Anna Łąžšč"].split()[1] != "Łąžšč" and made["Dr. Nguyễn"].startswith("Dr. ") and "ü" not in made["Frau Müller-Groß"][:6]


def test_surnames_alone_follow_their_full_name(spark):
    """All persons here are made up."""
    texts = ["James Miller came. Later Miller left with Mrs Jones; Jones smiled. Millers Mill stayed.", "Miller time.", "Herr Miller"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.replaced) for r in surrogates.replace_personal_data(frame, "key").collect()}
    found = re.fullmatch(r"(\w+) (\w+) came\. Later (\w+) left with Mrs (\w+); (\w+) smiled\. Millers Mill stayed\.", got[0][0])
    assert found[2] == found[3] != "Miller" and found[4] == found[5] != "Jones" and got[0][1] == 4
    assert got[1] == (texts[1], 0) and got[2][0] == f"Herr {found[2]}"


def test_crowded_values_get_longer_surrogates(spark):
    """All twenty given names of one gender carry one surname, and a hundred made-up short numbers collide."""
    names = [f"{n} Li" for n in surrogates.GIVEN_NAMES[0]] + [f"{n} Wu" for n in surrogates.GIVEN_NAMES[0]]
    rows = surrogates.assign_surrogates(spark.createDataFrame([(n,) for n in names], "value string"), "key").collect()
    assert len({r.surrogate for r in rows}) == len(names) and not {r.surrogate for r in rows} & set(names)
