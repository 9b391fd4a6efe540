"""Each text operator against a plain version of the same job, on small rows made up for the test."""

import hashlib
import os
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from stocktake.llm import (
    byte_bpe, chat_format, cuckoo, edit_fingerprints, html_extraction, learned_partitions, line_dedup, mixing,
    near_duplicates, substring_dedup, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, __row string, n_chars long"


def passage(seed: int, count: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdeorst"), 5)) for _ in range(count))


TEXTS = [
    None, "", " \n\t ", "one", "Ünï çødé  text", passage(1, 80), passage(1, 80), passage(1, 78) + " changed end",
    passage(2, 60) + "\n" + passage(3, 40), passage(3, 40) + "\nA line of its own", "  a LINE of its own \nshort\nshort",
    "same " * 90, passage(4, 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", ["a", "b", None][i % 3], "clash", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, TEXTS[9], None, None, None, None)], SCHEMA)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_near_duplicates_match_all_pairs(docs):
    rows = plain(docs.where("doc_id is not null"))
    sets = []
    for _, text in rows:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    root[i] = root[j] = min(root[i], root[j])
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[root[i]].append(doc_id)
    expected = Counter((doc_id, len(sets[i]), min(least[root[i]])) for i, (doc_id, _) in enumerate(rows))
    found = near_duplicates.near_duplicates(docs.where("doc_id is not null"))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


def test_distinct_documents_survive_another_split_of_the_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs")
    texts = [passage(100 + i % 30, 40) for i in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).write.parquet(path)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "6")  # a task for each file
        kept = near_duplicates.distinct_documents(spark.read.parquet(path))
        spark.conf.set(setting, "1")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    finally:
        spark.conf.unset(setting)


def test_shared_shingles_counts_every_pair():
    sets = [np.unique(np.random.default_rng(i).integers(0, 3000, 1500).astype(np.uint64)) for i in range(6)]
    shared, sizes = near_duplicates.shared_shingles(sets[:2], sets[2:])
    assert shared.tolist() == [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets[:2]]
    assert sizes[1, 2] == len(sets[1]) + len(sets[4])


def test_repeated_passages_match_plain_windows(docs):
    rows, length = plain(docs), 35
    words = [WORD.findall(text) for _, text in rows]
    times = Counter(tuple(own[i:i + length]) for own in words for i in range(len(own) - length + 1))
    expected = Counter()
    for (doc_id, _), own in zip(rows, words, strict=True):
        gone = {i + k for i in range(len(own) - length + 1) if times[tuple(own[i:i + length])] > 1 for k in range(length)}
        expected[doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)] += 1
    found = substring_dedup.remove_repeated_passages(docs, length).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected


def without_repeated_lines(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    return Counter((doc_id, "\n".join(line for line in text.split("\n") if len(key(line)) < 10
                                      or min(holders[key(line)]) == doc_id)) for doc_id, text in rows)


def test_lines_go_and_come_back_with_documents(docs):
    known = docs.where("doc_id is not null").select("doc_id", "text")
    index = line_dedup.add_documents(line_dedup.index_lines(known.where("doc_id < 7")), known.where("doc_id >= 7"))
    found = line_dedup.dedup_lines(known, index).collect()
    assert Counter((r.doc_id, r.text or "") for r in found) == without_repeated_lines(plain(known))
    index = line_dedup.remove_documents(index, known.where("doc_id = 9"))
    rest = known.where("doc_id != 9")
    found = line_dedup.dedup_lines(rest, index).collect()
    assert Counter((r.doc_id, r.text or "") for r in found) == without_repeated_lines(plain(rest))


def test_cuckoo_filter_holds_what_it_should():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64)
    table = cuckoo.empty_filter()
    cuckoo.insert(table, hashes)
    here = np.zeros(len(hashes), int)
    assert cuckoo.contains(table[None], here, hashes).all()
    cuckoo.delete(table, hashes[:1000])
    assert cuckoo.contains(table[None], here, hashes)[1000:].all()
    assert cuckoo.contains(table[None], here, hashes)[:1000].mean() < 0.01


def test_tokens_equal_the_reference_tokenizer(docs):
    lines = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(lines),
                              special_tokens={})
    for row in byte_bpe.encode_and_decode(docs, lines).collect():
        ids = known.encode_ordinary(row.text or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row.decoded).decode() == (row.text or "")


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert all(0 <= r.taken <= 3 * r.size for r in rows) and len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4 * mixing.BLOCK_WORDS  # a last block can be short, three times
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(docs).collect()))


def test_whole_copies_meet_the_targets(spark):
    random = np.random.default_rng(5)
    rows = [(i, "word " * int(n), "abc"[i % 3]) for i, n in enumerate(random.integers(1, 300, 240))]
    rows.append((240, "word " * 3000, "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mix_sources(docs).collect()}
    taken = Counter()
    for row in mixing.mixed_documents(docs).collect():
        taken[row.source] += len(row.text.split())
    assert all(abs(taken[source] - target) < 50 for source, target in targets.items())


def test_seats_go_to_the_highest_quotients():
    votes = [53, 24, 23, 0]
    quotients = sorted(((v / (2 * s + 1), -i) for i, v in enumerate(votes) for s in range(60) if v), reverse=True)
    assert mixing.apportion(np.array(votes), 57).tolist() == [sum(-i == p for _, i in quotients[:57]) for p in range(4)]


def test_toxic_words_are_learned(spark):
    texts = [(i, passage(i, 30) + (" vile" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found if r.doc_id < 400) > 390
    assert all(0 <= r.score <= 1 for r in found)


def test_fingerprints_follow_edits(docs):
    text = passage(9, 300)
    cut = text[:700] + text[720:]
    one, edited, other = edit_fingerprints.fingerprints(
        np.frombuffer((text + cut + passage(10, 300)).encode(), np.uint8), np.cumsum([0, len(text), len(cut), len(text)]))
    bins = [[own[i:i + 4] for i in range(0, 256, 4)] for own in (one, edited, other)]
    assert sum(a == b for a, b in zip(bins[0], bins[1], strict=True)) > 45
    assert sum(a == b for a, b in zip(bins[0], bins[2], strict=True)) < 5
    prints = edit_fingerprints.add_fingerprints(docs, {"text": "fingerprint"})
    assert {(5, 6), (5, 7)} & {(r.like, r.doc_id) for r in edit_fingerprints.similar_texts(prints).collect()}


def test_equal_texts_have_equal_fingerprints_after_any_text():
    texts = [passage(20 + i % 40, 1 + i % 7)[i % 40 % 5:] for i in range(40)]
    for text in [*texts, "a", "ab", "abc"]:
        found = set()
        for before in ["", "x", "yz", *texts]:
            data = np.frombuffer((before + text).encode(), np.uint8)
            found.add(edit_fingerprints.fingerprints(data, np.array([0, len(before), len(data)]))[1])
        assert len(found) == 1


def test_similar_texts_are_found_behind_an_unlike_one(spark):
    def bins(own: int, same: range) -> str:
        return "".join(f"{i + 1 if i < 2 or i in same else own * 256 + i:04x}" for i in range(64))
    prints = spark.createDataFrame([(1, bins(1, range(0))), (2, bins(2, range(0, 64, 2))), (3, bins(3, range(0, 64, 2)))],
                                   "doc_id long, fingerprint string")
    assert [(r.doc_id, r.like) for r in edit_fingerprints.similar_texts(prints).collect()] == [(3, 2)]


def test_chats_read_back(spark):
    turns = [(1, 0, "user", r"a\1 <turn></turn>"), (1, 1, "assistant", "<text>\\"), (1, 2, "user", None),
             (2, 0, "assistant", "out of order"), (None, None, None, None)]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chats.withColumn("turns", chat_format.read_turns("formatted")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(role, text or "") for _, _, role, text in turns[:3]]
    assert [s.text for s in found[1].segments if s.loss] == ["\\1text>\\0"]
    assert [found[i].in_order for i in (1, 2, None)] == [True, False, False]


def test_articles_without_what_is_around_them(spark):
    page = ("<html><body><header>Site</header><div class='cookie-notice'>We use</div><nav>Menu</nav><div id=post>"
            "<h1>T&eacute;</h1><p>One <i>t</i>wo&nbsp;x<br>y {}</p><div class=advert>Buy</div><script>'<p>'</script></div>"
            "<section id=comments><p>First!</p></section><footer>End</footer></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None)]
    found = html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Té\nOne two x y {i}" for i in range(5)} | {9: ""}


@pytest.mark.parametrize("page", [
    "<nav>A long menu of many links</nav><div class='content has-sidebar'><article><p>Text</p></article></div>",
    "<div class='content has-sidebar'><p>All of the text</p><div class=sidebar>Side</div></div>",
    "<body><form action=/><nav>Menu</nav><div><p>All of the text</p></div></form></body>",
    "<main class=no-ads><div class='search page'><article>Text</article></div></main><footer>A long line at the end</footer>",
    "<div id=post><p>Text</p></div><section id=comments><p>Readers wrote more than the author</p></section>",
    "<main><p>Text of the page</p></main><aside><article>Another</article></aside>",
])
def test_names_alone_hide_no_article(page):
    assert html_extraction.extract(page, None) in ("Text", "All of the text", "Text of the page")


def test_articles_without_text_that_a_host_repeats(spark):
    page = ("<div class=page><div class=legal>A long line that all pages of the host have</div><div id=post><p>Text {}</p>"
            "<p class=advert>Buy {}</p><p>Read on</p></div><span class=x>The end</span></div>")
    rows = [(i, f"http://h.example/{i}", page.format(i, i)) for i in range(5)]
    rows += [(i, "http://copies.example/", "<p>One article</p><p>in copies</p>") for i in range(5, 9)]
    found = html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Text {i}" if i < 5 else "One article\nin copies" for i in range(9)}


def test_articles_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([(i, "http://h.example/", "<p>Text</p>", "own", 7, None) for i in range(3)],
                                  "page_id long, url string, html string, host string, share int, slot string")
    found = html_extraction.extract_articles(pages)
    assert sorted(map(tuple, found.collect())) == sorted((*row, "Text") for row in pages.collect())


def test_nearest_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]  # copies tie
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None] * 4), rows[1]]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = learned_partitions.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    for query, vector in [row for row in rows if row[0] % 20 == 0]:
        scores = sorted((-float(np.dot(np.float64(vector), np.float64(other))), i) for i, other in rows if i != query)
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [
            i for _, i in sorted((round(s, 9), i) for s, i in scores)[:5]]


@pytest.mark.parametrize("count", [600, 5000])
def test_vectors_in_several_parts_are_found(spark, count):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    rows = (centres[random.integers(0, 40, count)] + 0.7 * random.normal(size=(count, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    assert learned_partitions.learn_router(vectors, count).weights.shape[1] == 4
    found = {(r.query_id, r.vec_id) for r in learned_partitions.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    scores = np.float64(rows[::20]) @ np.float64(rows).T
    scores[np.arange(len(scores)), np.arange(0, count, 20)] = -np.inf
    wanted = {(20 * query, int(near)) for query, order in enumerate(np.argsort(-scores, axis=1)[:, :20]) for near in order}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_articles_keep_text_that_pages_share(spark):
    page = ("<html><body><nav>Home</nav><article><h1>Title {0}</h1><h2>Background</h2><p>Text {0}.</p><h2>Sources</h2>"
            "<p>The same end.</p><div class='advert'>Buy!</div></article></body></html>")
    pages = spark.createDataFrame([(i, f"https://made-up.example/{i}", page.format(i)) for i in range(5)],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_extraction.extract_articles(pages).collect()} == {
        i: f"Title {i}\nBackground\nText {i}.\nSources\nThe same end." for i in range(5)}


@pytest.mark.parametrize("job", [near_duplicates.near_duplicates, substring_dedup.remove_repeated_passages,
                                 mixing.mix_sources, lambda d: line_dedup.dedup_lines(d, line_dedup.index_lines(d)),
                                 near_duplicates.distinct_documents, mixing.mixed_documents,
                                 lambda d: edit_fingerprints.add_fingerprints(d, {"text": "print"}),
                                 lambda d: html_extraction.extract_articles(d.selectExpr("doc_id", "lang url", "text html", "__row")),
                                 lambda d: learned_partitions.nearest_vectors(*[d.selectExpr(
                                     "doc_id vec_id", "array(1f, 2f) embedding")] * 2)])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0
