"""Token files, packing, embeddings and page texts: round trips and brute force."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.embedding_dedup import buckets, embedding_duplicates, hash_plan
from ledgerflow.llm.html_text import blocks, main_text
from ledgerflow.llm.packing import Packer, pack_documents
from ledgerflow.llm.token_coder import decode, encode
from ledgerflow.llm.token_files import DamagedBlock, pack_segment, read_segment, read_token_files, write_token_files
from ledgerflow.llm.tokens import encoder

TEXTS = [None, "", "a", " two  words\n", "don't stop 123 __x__ ½ ²", "naïve café — 漢字 😀", "<|endoftext|> inside", "long text " * 3000, "a"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _expected(tokenizer: str, end: int) -> list[list[int]]:
    own = Tokenizer.from_file(tokenizer)
    return [own.encode(t or "", add_special_tokens=False).ids + [end] for t in TEXTS]


def test_words_encoded_apart_give_the_same_ids(tokenizer):
    own, kept = Tokenizer.from_file(tokenizer), encoder(tokenizer)
    rng = random.Random(1)
    pool = [chr(c) for c in [*range(0x530), *range(0x2000, 0x2070)]] + list(" \n\t'std_") * 60
    for _ in range(3000):
        text = "".join(rng.choice(pool) for _ in range(rng.randint(0, 25)))
        assert np.frombuffer(kept.packed(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_coder_gives_back_every_id():
    rng = np.random.default_rng(2)
    for ids, digits in ((rng.integers(0, 1 << 16, (5, 300)), 4), (np.zeros((2, 600), int), 4), (rng.integers(0, 1 << 20, (3, 100)), 5)):
        coded = encode(ids, digits)
        assert (decode(coded, ids.shape[1], digits) == ids).all()
    assert sum(map(len, encode(np.tile(np.arange(50), (4, 20)), 4))) < 4 * 1000 * 2 / 4


def test_texts_encoded_together_give_the_same_ids(tokenizer):
    texts = [*TEXTS, "it's 'so' we'll'd \n\n end \t", "'", "x'r", " ", "\x1c", "a\x1cb"] * 3
    assert encoder(tokenizer).packed_all(texts) == [encoder(tokenizer).packed(t) for t in texts]
    own = Tokenizer.from_file(tokenizer)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer).packed_all(texts)] == [own.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_damage_is_noticed():
    ids = np.arange(3000, dtype="<u4").tobytes()
    data = bytearray(pack_segment([7, 8], [ids, b""]))
    assert [*read_segment(bytes(data))] == [(7, 0, ids), (8, 3000, b"")]
    data[-900] ^= 1
    with pytest.raises(DamagedBlock):
        [*read_segment(bytes(data))]


def test_token_files_round_trip(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)][::-1], "doc_id long, text string, ids string")
    write_token_files(docs, f"{scratch}/files", tokenizer)
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.doc_id)
    want = _expected(tokenizer, 0)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:k])) for k in range(len(want))]
    write_token_files(docs.limit(0), f"{scratch}/none", tokenizer)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").coalesce(1)
    rows = pack_documents(docs, tokenizer).collect()
    for k, want in enumerate(_expected(tokenizer, 1)):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert [r.start for r in own] == np.cumsum([0] + [len(r.ids) // 4 for r in own])[:-1].tolist()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) <= 2048 and sum(n < 2048 for n in sequences.values()) <= 1


def test_packing_keeps_all_three_limits():
    rng = random.Random(8)
    packer, needs, pieces = Packer((100, 4, 50), cut=False), [], []
    for k in range(3000):  # instruction examples, of which a part bears loss
        tokens = rng.randint(1, 60)
        needs.append((tokens, rng.randint(0, min(tokens, 50))))
        pieces += packer.add(k, *needs[k])
    pieces += packer.fill()
    assert sorted(p[0] for p in pieces) == [*range(3000)]
    used: dict[int, np.ndarray] = {}
    for name, _, size, sequence, _ in pieces:
        used[sequence] = used.get(sequence, np.zeros(3, int)) + (size, 1, needs[name][1])
    assert (np.array([*used.values()]) <= (100, 4, 50)).all()
    with pytest.raises(ValueError):
        [*packer.add(0, 101, 0)]


def test_documents_are_packed_by_their_loss(spark, tokenizer):
    rows = [(k, "some words of a prompt and its answer", 1 + k % 5 if k % 7 else None) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, answer long").coalesce(1)
    for cut in (True, False):
        pieces = pack_documents(docs, tokenizer, limits=(100, 50, 12), loss_tokens="answer", cut=cut).collect()
        used: dict[int, int] = {}
        for r in pieces:
            size, loss = len(r.ids) // 4, rows[r.doc_id][2]
            assert size == r.doc_tokens or cut and loss is None
            used[r.sequence_id] = used.get(r.sequence_id, 0) + (size if loss is None else loss)
        assert sum(len(r.ids) // 4 for r in pieces) == 200 * pieces[0].doc_tokens and max(used.values()) <= 12


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 16))
    near = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.2)])
    rows = [*near.tolist(), near[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    found = sorted(embedding_duplicates(spark.createDataFrame([(k, v, 1) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, links int")).collect())
    unit = np.array(rows[:241]) / np.linalg.norm(rows[:241], axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([r.n_links for r in found])
    assert (got[:241] <= links).all() and got.sum() >= 0.95 * links.sum() and not got[241:].any()
    assert all(r.kept == (r.component_id == r.vec_id) for r in found) and len(found) == len(rows)
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("mean", [0, 1])  # around 1 all vectors lean the same way, at a mean cosine of 0.5
def test_compared_pairs_grow_slower_than_all_pairs(mean):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(32_000, 64)) + mean
    compared = []
    for n in (4_000, 32_000):
        keys = buckets(x[:n], hash_plan(x[:1000].tolist(), n))
        compared.append(sum(int((times * (times - 1) // 2).sum()) for times in (np.unique(own, return_counts=True)[1] for own in keys.T)))
    assert compared[1] < 8**1.5 * compared[0] and compared[1] < 0.2 * 32_000**2 / 2


def test_pairs_at_the_limit_share_a_bucket():
    rng = np.random.default_rng(9)
    x, y = rng.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    near = 0.9 * x + 0.19**0.5 * y / np.linalg.norm(y, axis=1)[:, None]  # at cosine 0.9 exactly
    for n in (4_000, 1_000_000):
        plan = hash_plan(x[:1000].tolist(), n)
        assert (buckets(x, plan) == buckets(near, plan)).any(axis=1).mean() > 0.97


def test_page_parts_are_told_apart():
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><header><h1>A &amp; B</h1></header>"
        "<p>one <b>bo</b>ld<br>line<p>two<section class=comments><p>no</p></section></article><footer>end</footer><script>var x='</p>'</script>"
    )
    assert blocks(page) == (["A & B", "one bold line", "two"], [])
    assert blocks("") == ([], []) and blocks("plain  text") == ([], ["plain text"])


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post with-sidebar"><h2 id="related-work">A</h2><p>b c</p></article>',
        '<main class="no-sidebar search"><h2 id="comments">A</h2><section id="search-results">b c</section></main>',
        '<div class="widget"><article><h2>A</h2><p>b c</p></article></div><div class="ad">x</div>',
        '<article><div class="header"><h1>A</h1></div>b c</article>',
        '<main><div class="sidebar"><article><h2>A</h2><p>b c</p></article></div></main>',
        '<div class="header"><main><h2>A</h2><p data-id="ad">b c</p></main></div>',
        '<article><figure><img src="x"><figcaption>A</figcaption></figure>b c<div class="comments"><article>much longer than that</article></div></article>',
        '<form action="x"><input><article><h2>A</h2><p>b c</p></article></form>',
        "<nav><a>menu</a><article><h2>A</h2><p>b c</p></article>",
        "<header>x<article><h2>A</h2><p>b c</p></article></header><aside><article>a teaser that is longer</article></aside>",
        '<article>A<p>b c</p></article><div class="related-posts"><article>teaser that is longer</article></div><div class="sidebar"><article>t</article></div>',
    ],
)
def test_names_do_not_hide_the_article(page):
    assert blocks(page)[0] == ["A", "b c"]


def test_broken_tags_take_no_longer_than_their_length():
    start = time.process_time()
    for tag in ("<a ", "<script ", "<! ", "<p x='"):
        blocks(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 20


def test_teasers_are_not_the_article():
    page = "<div><p>The text of this page stands here.</p><p>It is long.</p></div><article>More news</article>"
    assert blocks(page) == ([], ["The text of this page stands here.", "It is long.", "More news"])


def test_repeated_runs_of_a_host_are_dropped(spark):
    frame = "<div>Home News Sport About Us</div><p>{}</p><div>All of it is kept by us</div>"
    rows = [(k, f"http://h.org/{k}", frame.format(f"page number {k} says this")) for k in range(5)]
    rows += [(7, "http://other.org/", frame.format("alone")), (8, None, None), (9, "x", "")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(5)] == [f"page number {k} says this" for k in range(5)]
    assert found[7].count("\n") == 2 and found[8] == found[9] == ""


def test_copies_of_an_article_keep_their_text(spark):
    rng = random.Random(3)
    story = ["".join(f"{rng.choice(TEXTS[4].split())}{rng.random()} " for _ in range(20)).strip() for _ in range(4)]
    menu, adverts = "<div>Home News Sport About Us</div>", ["buy one of these now please", "sell all of those here today"]
    body = "".join(f"<p>{part}</p>" for part in story)
    rows = [(k, f"http://{host}.org/{k}", f"{menu}{body}<p>{adverts[k % 2]}</p><p>seen {k} times</p>") for k, host in enumerate("aaaaaabbbbbb")]
    rows += [(20 + k, f"http://b.org/{k}", f"{menu}<p>{k} {'other text ' * 9}{k}</p>") for k in range(3)]
    found = {r.page_id: r.text.split("\n") for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = [" ".join(part.split()) for part in story]
    assert all([line for line in found[k] if line in want] == want for k in range(12))
    assert all("Home News Sport About Us" not in found[k] for k in (*range(6, 12), 20, 21, 22))


def test_template_text_inside_marked_articles_is_removed(spark):
    # Made-up pages: the pitch has no tell-tale name; a third of the articles quote one passage.
    pitch = "<p>Enjoyed this story? Our editors send one like it every week.</p>"
    quote = "A passage that several of these articles quote in full length."
    own = [[f"Story number {k}", f"What happened on day {k} is told here, in words of its own: {k * k}."] + [quote] * (k % 3 == 0) for k in range(30)]
    rows = [(k, f"https://news.org/{k}", f"<article><h1>{b[0]}</h1>{''.join(f'<p>{t}</p>' for t in b[1:])}{pitch}</article>") for k, b in enumerate(own)]
    # The same article at many addresses of another host, with one line that differs.
    rows += [(100 + k, f"https://copies.org/{k}", f"<article><p>{quote}</p><p>One more paragraph of the same article.</p><p>Seen {k} times</p></article>") for k in range(30)]
    found = {r.page_id: r.text.split("\n") for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(30)] == own
    assert all(found[100 + k] == [quote, "One more paragraph of the same article.", f"Seen {k} times"] for k in range(30))
