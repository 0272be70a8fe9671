from mrrlens.llm.html_text import article_text, extract_text

PAGES = "page_id long, url string, html string"


def alone(page):
    return article_text(page, [], [])


def test_only_the_article_stays():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
    <div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> -->
    <article><h1>Title &amp; more</h1><p>One   two<br>three <b>four</b>.<p title="a > b">Five&nbsp;six
    <script>var x = "</p>";</script> seven</p><aside>Aside</aside><form><input>Send</form>
    <ul><li>a<li>b</ul><div class="ad">Buy</div><span class="share-buttons">Share <span>it</span> now</span>
    <section id="comments"><p>First!</p></section></article><footer>&copy; me</footer>"""
    assert alone(page).split("\n") == [
        "Title & more", "One two three four.", "Five six seven", "a", "b"]


def test_odd_pages():
    assert alone("") == "" and alone("just text") == "just text"
    assert alone("<p>a</div></b><p>b</article>") == "a\nb"
    assert alone("<p>" + "word " * 100_000) == ("word " * 100_000).strip()
    assert alone("<div><div>menu</div><div class='text'><p>" + "long text " * 20 + "</p></div></div>") == \
        ("long text " * 20).strip()


def test_template_of_a_host(spark):
    """Without semantic elements, the template tells the article from what every page repeats."""
    def page(i):
        return (f'<div class="top">Site name</div><div class="x"><p>Own text number {i} is here and goes on '
                f'for a while.</p><p>Read on every page.</p></div><div class="low">Imprint {i % 3}</div>')
    rows = [(i, f"http://Host.example/{i}", page(i)) for i in range(30)]
    rows += [(98, None, None), (99, "http://small.example/1", "<article><p>Alone</p></article>"), (98, "", "")]
    got = {}
    for r in extract_text(spark.createDataFrame(rows, PAGES)).collect():
        got[r.page_id] = r.text
        assert r.n_chars == len(r.text)
    assert got.pop(98) == "" and got.pop(99) == "Alone"
    assert got == {i: f"Own text number {i} is here and goes on for a while." for i in range(30)}
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_copies_are_no_template(spark):
    """An article under many addresses keeps its text, alone on its host or among other pages."""
    copy = "<table><tr><td>The same article text on every address.</td></tr><tr><td>Its end.</td></tr></table>"
    rows = [(i, f"http://one.example/a?ref={i}", f"<nav>Link {i}</nav>{copy}") for i in range(12)]
    rows += [(20 + i, f"http://more.example/a?page={i}", copy) for i in range(12)]
    rows += [(40 + i, f"http://more.example/{i}", f"<div><p>Own text {i}.</p></div>") for i in range(40)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert {got[i] for i in range(32) if i in got} == {"The same article text on every address.\nIts end."}
    assert all(got[40 + i] == f"Own text {i}." for i in range(40))


def test_names_only_hint_at_parts_beside_the_article():
    """A listed word in a name drops small parts, never what holds the article or most of the text."""
    text = ("Long text of the article goes here. " * 5).strip()
    for page in (
            f'<div class="content-with-sidebar"><article><p>{text}</p></article></div>',
            f'<main><div class="elementor-widget-container"><article><p>{text}</p></article></div>'
            '<div class="sidebar"><p>Side</p></div></main>',
            f'<form id="search"><div class="x"><p>{text}</p></div></form><div class="ad">Buy</div>',
            f'<article><div class="content-with-sidebar"><p>{text}</p><div class="ad">Buy</div></div></article>',
            f'<main><article><p>{text}</p></article><aside><article><p>Next</p></article></aside></main>'):
        assert alone(page) == text
    assert alone("<article><p>Short.</p></article><div class='ad'>A longer text to buy things</div>") == "Short."
    assert alone('<p>Use the <span class="search-term">right</span> word</p>') == "Use the right word"
    assert alone("".join(f'<div class="search-result"><p>Found {i}</p></div>' for i in range(4))) == \
        "Found 0\nFound 1\nFound 2\nFound 3"


def test_the_whole_article_stays():
    """Title, lead and parts of the text outside the container with most of it belong to the article."""
    text = ("Long text of the article goes here. " * 5).strip()
    low = '<div class="low">Imprint</div><ul><li><a href="/x">Other page</a></li></ul>'
    whole = f"Title\nLead\n{text}\nThe end."
    for page in (
            f'<div class="post"><h1>Title</h1><p>Lead</p><div class="body"><p>{text}</p></div><p>The end.</p></div>',
            f'<h1>Title</h1><div><p>Lead</p></div><div class="body"><p>{text}</p></div><div><p>The end.</p></div>',
            f'<main><h1>Title</h1><p>Lead</p><article><p>{text}</p></article><p>The end.</p></main>',
            f'<div><h1>Title</h1><p>Lead</p><article><p>{text}</p><p>The end.</p></article></div>'):
        assert alone(page + low) == whole


def test_headers_of_articles_on_a_host_stay(spark):
    def page(i):
        return (f'<header><p>Site name</p></header><div class="post"><header><h1>Title {i}</h1></header>'
                f'<div class="body"><p>Own text number {i} is here and goes on for a while.</p></div></div>')
    rows = [(i, f"http://host.example/{i}", page(i)) for i in range(20)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Title {i}\nOwn text number {i} is here and goes on for a while." for i in range(20)}


def test_nothing_is_lost_after_icons():
    """Closed icons and tags that only begin like a hidden one do not swallow what follows."""
    for icon in ('<svg class="i" width="1"/>', "<svg/>", "<svg-icon></svg-icon>", "<title-bar></title-bar>",
                 '<svg viewBox="0 0 1 1"><title>Icon</title><path d="M0"/></svg>', "<svg title='a/>b'></svg>"):
        assert alone(f"<article><p>Before {icon}it.</p><p>After.</p></article>") == "Before it.\nAfter."
    assert alone("<article><p>Before.</p><script/>var x;</script><p>After.</p></article>") == "Before.\nAfter."


def test_telling_names_are_read_as_a_whole():
    text = ("Long text of the article goes here. " * 5).strip()
    for name in ("related-work", "social-history", "search-methods", "share-prices"):
        assert alone(f'<article><p>{text}</p><div class="{name}"><p>Own part.</p></div></article>') == \
            f"{text}\nOwn part."
    for name in ("related", "related-posts", "social-media-links", "commentList", "site-comments", "ad-slot", "ad-300"):
        assert alone(f'<article><p>{text}</p><div class="{name}"><p>Other.</p></div></article>') == text


def test_buttons_in_a_sentence_stay():
    assert alone("<article><p>Click <button>Save</button> to store.</p><p><button>Share</button></p>"
                 "<button>Print</button><p>End.</p></article>") == "Click Save to store.\nEnd."


def test_headings_that_articles_share_stay(spark):
    """Only what stands on every page is a notice; without the template that notice would stay."""
    def page(i):
        part = f"<h2>Summary</h2><p>In short {i}.</p><p><b>Sources</b></p><p>Book {i}.</p>" if i % 2 else ""
        return (f'<div class="top">Site name</div><div class="x"><h2>Text</h2><p>Own text number {i} is here and goes '
                f'on for a while.</p>{part}<p>Read on every page.</p></div>')
    rows = [(i, f"http://host.example/{i}", page(i)) for i in range(30)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    own = "Text\nOwn text number {0} is here and goes on for a while."
    assert got == {i: (own + "\nSummary\nIn short {0}.\nSources\nBook {0}." if i % 2 else own).format(i)
                   for i in range(30)}
    assert "Read on every page." in alone(page(1))
