"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotflow.llm import line_chunks, main_text, mixing, near_copies, neighbours, packing, quality, repeats, store, tokens, warc, wavelet

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_lines string"


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    lines = lambda n: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(n))
    shared, base = lines(12), lines(15)
    near = base.replace(base.split()[20], "changed", 1)
    return [None, "", " \n\t ", "one two", "one two", base, near, base, f"{lines(3)}\n{shared}", f"{shared}\n{lines(4)}", lines(300), "<|endoftext|> x  y", *(lines(6) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", None if i % 5 == 0 else f"s{i % 5}", "clash") for i, t in enumerate(_texts())], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_ids_are_those_of_the_whole_text():
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\tab'1.é<|́s\x1f￿") for _ in range(30)) for _ in range(500)] + _texts()
    texts += ["".join(rng.choice([" ", "\n", "a", "'s", "́", ".", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]) for _ in range(12)) for _ in range(500)]
    for name, spaces in (("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "leading")):
        for group in (20, 4_000_000):
            encoder, library = tokens.PieceEncoder(_file(name), spaces, group_chars=group), Tokenizer.from_file(_file(name))
            for text, found in zip(texts, encoder.encode(texts), strict=True):
                assert found.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_marks_after_words_are_looked_up_once():
    encoder, asked = tokens.PieceEncoder(_file("byte_bpe_50k.json"), "leading"), []

    class Model:
        def tokenize(self, text, model=encoder.model):
            asked.append(text)
            return model.tokenize(text)

    encoder.model = Model()
    found = [ids.tolist() for ids in encoder.encode(["one, two, three,", "four, five."])]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in ("one, two, three,", "four, five.")]
    assert sorted(asked) == sorted(["one", "Ġtwo", "Ġthree", "four", "Ġfive", ",", "."])


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(0).integers(0, 700, 3000).astype(np.uint32)
    _, ends, matrix = wavelet.from_bytes(wavelet.to_bytes([None, 4], np.array([1000, 3000]), values))
    listed = values.tolist()
    assert matrix.tokens().tolist() == listed and ends.tolist() == [1000, 3000]
    for at in (0, 511, 512, 2999):
        assert matrix[at] == listed[at]
    for token in (listed[0], listed[7], 699, 5000):
        places = [i for i, v in enumerate(listed) if v == token]
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 2000) == sum(100 <= p < 2000 for p in places)
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places, None]


def test_token_files_round_trip(docs, none):
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    files = wavelet.write_token_files(docs, _file("byte_bpe_50k.json"), tokens_per_file=500)
    found = {r.doc_id: r for r in wavelet.read_documents(files).collect()}
    start = 0
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i].start == start and np.frombuffer(found[i].tokens, "<u4").tolist() == ids
        start += len(ids)
    assert wavelet.read_documents(wavelet.write_token_files(none, _file("byte_bpe_50k.json"))).count() == 0


def test_archives_round_trip_with_record_starts_inside_payloads(spark):
    inner = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n"
    pages = [(1, "u 1", "same"), (2, None, None), (3, "u", "same"), (4, "u", inner * 40), (5, "u", ""), (6, "u", "é" * 3000)]
    folder = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    for block in (100, 1 << 20):
        found = {r.page_id: r for r in warc.read_archive(spark, folder, block).collect()}
        assert len(found) == len(pages)
        for i, _, html in pages:
            data, target = (html or "").encode(), {1: 3, 2: 5}.get(i)
            assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and found[i].payload_bytes == len(data)
            assert (found[i].refers_to, found[i].payload) == (target, None if target else data)


def test_archives_hold_headers_of_any_length_and_end_with_a_whole_record(spark, tmp_path):
    pages = [(1, "u", "a"), (2, "data:" + "x y" * 60_000, "b"), (3, "u", "c")]
    folder = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    for block in (1000, 1 << 20):
        found = {r.page_id: (r.url, r.payload) for r in warc.read_archive(spark, folder, block).collect()}
        assert found == {i: (url.replace(" ", "%20"), html.encode()) for i, url, html in pages}
    # A made-up record whose block is cut off.
    (tmp_path / "part-0").write_bytes(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\ncut off")
    with pytest.raises(Exception, match="no whole record at byte 0"):
        warc.read_archive(spark, str(tmp_path), 1000).collect()


def test_packing_keeps_every_token_once_without_padding(docs, none):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, _file("word_bpe_49k.json"), window=256).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.tokens))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    for i, text in enumerate(_texts()):
        joined = np.frombuffer(b"".join(t for _, t in sorted(pieces[i])), "<u4").tolist()
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(none, _file("word_bpe_49k.json")).count() == 0


def test_main_text_leaves_out_what_stands_beside_the_article(spark):
    page = (
        "<head><title>T</title></head><body><div id='menu'><a href=x>Home</a></div><div class=content><h2>Title</h2>"
        "<p>Some <b>lo</b>ng text, with marks &amp; more.<p>Short.</p><div class='cookie-notice'>We use cookies.</div></div>"
        "<script>x='<p>no</p>'</script><div class=comments><p>Great post, thanks.</p></div><div id=footer>c</div></body>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(rows).collect()} == {1: "Title Some long text, with marks & more. Short.", 2: "", 3: ""}


def test_main_text_holds_all_parts_of_the_article():
    lead, body = "A lead, in short.", "A long body, with many words and marks. " * 20
    for page in (
        f"<article><h1>The title</h1><p>{lead}</p><div><p>{body}</p></div></article>",
        f"<div><h1>The title</h1><p>{lead}</p><ul><li>{body}</li></ul></div>",
    ):
        assert main_text.main_text(f"<body><nav><a href=x>Home</a></nav>{page}</body>") == f"The title {lead} {body.strip()}"


def test_main_text_of_pages_whose_wrapper_is_named_after_a_part_beside_the_article():
    article = "<p>Some long text, with marks and more.</p><p>It goes on, as texts do.</p>"
    comments = "<div class=comments><p>Great post, thanks. I liked it, all of it, and will read it again.</p></div>"
    for start in ("<body><div class='layout no-sidebar'>", "<body class='comments-open'><div>", "<body><div class='page with-comments'><div id=search-result>"):
        assert main_text.main_text(f"{start}{article}{comments}") == "Some long text, with marks and more. It goes on, as texts do."


def test_main_text_of_elements_that_are_never_closed_and_of_paragraphs_named_for_their_subject():
    text = "Some long text, with marks and more."
    for start in ("<div>", "<div class=page>", "<div class=widget>"):
        assert main_text.main_text(start * 20_000 + f"<p>{text}") in ("", text)
    assert main_text.main_text("<div>" * 20_000 + f"<p>{text}") == text
    page = f"<div><p class=search-terms>{text}</p><p>{text}</p><p class=cookie-notice>We use cookies, as all do.</p></div>"
    assert main_text.main_text(page) == f"{text} {text}"


def test_repeated_passages_of_lines_go_but_for_the_first(docs, none):
    found = {r.doc_id: r for r in line_chunks.dedupe_lines(docs).collect()}
    texts = _texts()
    assert found[0].text is None and found[5].text == texts[5] and found[8].text == texts[8]
    assert found[7].n_removed_lines > 10 and found[9].n_removed_lines >= 6
    assert all(found[i].text == texts[i] for i in range(10, len(texts)))
    assert line_chunks.dedupe_lines(none).count() == 0


def test_repeated_passages_go_whole_wherever_chunks_are_cut(spark):
    rng = random.Random(11)
    line = lambda: " ".join(str(rng.random()) for _ in range(3))
    passages = [[line() for _ in range(n)] for n in (2, 3, 4, 6, 8, 12) for _ in range(5)]
    texts = []
    for _ in range(60):
        lines = [line()]
        for passage in rng.sample(passages, 3):
            start = rng.randint(0, len(passage) - 2)
            lines += [*passage[start:], *(line() for _ in range(rng.randint(1, 3)))]
        texts.append(lines)
    texts.append([*texts[3][:4], "", *texts[3][4:]])
    texts.append(texts[-1])
    seen, expected = set(), []
    for lines in texts:
        at = [n for n, x in enumerate(lines) if x]
        pairs = [(a, b + 1, tuple(lines[a : b + 1])) for a, b in zip(at, at[1:], strict=False)]
        gone = {n for a, b, pair in pairs if pair in seen for n in range(a, b)}
        seen.update(pair for _, _, pair in pairs)
        expected.append("\n".join(x for n, x in enumerate(lines) if n not in gone))
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in line_chunks.dedupe_lines(table).collect()}
    assert [found[i] for i in range(len(texts))] == expected and expected[-1] == ""


def test_near_copies_share_a_class(docs, none):
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert found == {i: {1: 0, 4: 3, 6: 5, 7: 5}.get(i, i) for i in range(len(_texts()))}
    assert near_copies.near_copies(none).count() == 0


def test_near_copies_of_one_text_are_linked_as_by_comparing_all(spark):
    """Made-up copies with a few words changed each, so that many pairs lie close to the limit."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 5)):
            words[at] = f"x{rng.randint(0, 3)}"
        texts.append(" ".join(words))
    runs = [Counter(zip(*(t.split()[n:] for n in range(5)), strict=False)) for t in texts]
    top = list(range(len(texts)))
    for a, b in ((a, b) for b in range(len(texts)) for a in range(b)):
        if (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total() and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = [low if t == high else t for t in top]
    assert 1 < len(set(top)) < len(top)
    found = near_copies.near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), stars=1).collect()
    assert [r.class_id for r in sorted(found)] == top


def test_bytes_that_an_earlier_document_has_are_removed(docs, none):
    seen, found = set(), {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(own) if s in seen for q in range(p, p + 50)}
        seen.update(own)
        assert found[i].kept == bytes(c for p, c in enumerate(data) if p not in gone)
    assert repeats.remove_repeats(none).count() == 0


def test_mix_meets_targets_and_repeats_no_document_more_than_twice(docs, none):
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    taken, target = Counter(), {}
    for r in mixing.mixed_pieces(*mixing.mix(sized, block_words=8)).collect():
        taken[r.source] += r.words
        target[r.source] = r.target
        assert r.turn < 2
    assert all(abs(taken[s] - target[s]) <= 24 for s in target)
    rows = mixing.mixed_documents(docs, block_words=8)
    assert rows.columns == docs.columns and sum(len(WORD.findall(r.text)) for r in rows.collect()) == sum(taken.values())
    assert mixing.mixed_documents(none).count() == 0


def test_rows_that_share_a_doc_id_or_have_none_stay_documents_of_their_own(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (2, texts[3])]
    table = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, table, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2]), (2, texts[3])])
    once = mixing.mixed_documents(table, share=1.0, most=1.0).collect()
    assert Counter((r.doc_id, r.text) for r in once) == Counter(rows)


def test_mix_counts_words_per_row_and_shares_the_excess_of_full_sources(spark):
    rows = [(1, "a", 400), (1, "a", 0), (1, "a", 0), (None, "a", 0), (2, "b", 1000), (3, "c", 1000), (4, None, 0), (5, None, None)]
    found = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, source string, size long"), block_words=8).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, n or 0) for i, _, n in rows)
    # 3600 words: a stops at twice its size, and b and c share the other 2800 by their weights of 2 and 1.
    targets = {1: 800, 2: 2800 * 2 / 3, 3: 2800 / 3}
    for r in found:
        if r.size:
            assert r.target == pytest.approx(targets[r.doc_id]) and abs(r.taken - r.target) <= 8 and r.taken <= 2 * r.size
        else:
            assert r.taken == 0


def test_neighbours_are_found_and_ranked(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, hits = defaultdict(dict), 0
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5).collect():
        found[r.query_id][r.rank] = r.vec_id
    assert sorted(found) == list(range(0, 400, 20))
    for q, ranks in found.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:5]
        hits += len(set(best) & set(ranks.values()))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_of_repeated_rows_and_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 2)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 4)).round(3).tolist()
    rows = [*enumerate(vectors), (0, vectors[0]), (7, vectors[7]), (7, vectors[7]), (None, vectors[3]), (20, vectors[50]), (21, vectors[51])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5).orderBy("rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, round(r.score, 9)))

    def best(query, vector):
        scores = {(i, tuple(v)): float(np.dot(v, vector)) for i, v in rows if i not in (None, query)}
        ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0][0]))[:5]
        return [(rank, i, round(score, 9)) for rank, ((i, _), score) in enumerate(ranked, 1)]

    assert found.keys() == {0, 20, 40}
    assert found[0] == best(0, vectors[0]) and found[40] == best(40, vectors[40])
    assert sorted(found[20]) == sorted(best(20, vectors[20]) + best(20, vectors[50]))


def test_files_in_cloud_stores_are_named_as_arrow_does():
    names = {"s3a://b/x": "s3://b/x", "s3n://b/x": "s3://b/x", "file:///d/x": "/d/x", "file:/d/x": "/d/x", "gs://b/x": "gs://b/x", "/d/s3a://x": "/d/s3a://x"}
    assert {name: store.arrow_uri(name) for name in names} == names


def test_line_model_tells_junk_from_prose_it_has_not_seen(spark):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["the", "river", "was", "calm", "and", "birds", "sang"]) + str(rng.random())[2:5] for _ in range(14)) + "."
    junk = lambda: " | ".join("MENU" + str(rng.random())[2:5] for _ in range(9))
    rows = [(i, "\n".join((prose if i % 2 else junk)() for _ in range(5))) for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None)], "doc_id long, quality int")
    model = quality.fit_line_model(table, labels)
    kept = {r.doc_id: r.quality_rules.kept for r in quality.judged(table, model).collect()}
    assert kept.pop(500) is False and kept.pop(501) is False
    assert sum(kept[i] == bool(i % 2) for i in range(60, 120)) >= 57
    assert quality.fit_line_model(table, labels.limit(0)) is None


def test_long_and_repeated_documents_do_not_swell_the_fit(spark):
    good, bad = "The river was calm, and birds sang.\nIt was late.", "MENU | HOME | MENU\n| TOP |"
    rows = [(1, good), (2, bad)]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    fit = lambda more: quality.fit_line_model(spark.createDataFrame([*rows, *more], "doc_id long, text string"), labels, fit_lines=50)
    plain, more = fit([]), fit([(3, "x\n" * 50), (1, good), (2, bad), (2, bad)])
    assert np.array_equal(plain.line, more.line) and np.array_equal(plain.step, more.step)


def test_quality_counts_are_those_of_a_plain_count(docs, spark):
    # Made-up texts; the last ones repeat lines and words, with white space that is none of ours (U+00A0).
    more = ["a b c d e f g h i j k", "a b c d e " * 3, "x\n x\nx\n\n\nx \r\nx\u00a0\n", "#tag $5 | <b> 100%\u00a0& *", "w " * 9, "one two three four five six seven eight nine ten\n" * 2]
    texts = [*_texts(), *more]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in enumerate(more, len(_texts()))], "doc_id long, text string"))
    found = {r.doc_id: r.quality_rules for r in quality.judged(table, None).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed, not failed)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == want
