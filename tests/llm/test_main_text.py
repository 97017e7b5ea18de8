"""Main text of pages in layouts that the tree was not trained on.

The pages are made up for the test.  Blocks that begin with K belong to the
article, those that begin with D don't.
"""

import time

import pytest

from fleetlake.llm.html_text import main_text, text_blocks

K = "Kites flew over the harbour while the ferry unloaded its cars and the gulls fought over bread on the quay wall. " * 2
D = "Dear reader, this site needs your help, so please tell all your friends about it and come back every single day. "
MENU = "<ul><li><a href=/1>D one</a></li><li><a href=/2>D two</a></li><li><a href=/3>D three</a></li><li><a href=/4>D four</a></li></ul>"
BODY = f"<h1>Kites</h1><p>{K}</p><p>Kim agreed.</p><p>{K}</p>"

LAYOUTS = {
    "article in main": f"<nav>{MENU}</nav><main><article>{BODY}</article></main><footer><p>{D}</p></footer>",
    "role names": f"<div role=navigation>{MENU}</div><div role=main>{BODY}</div><div role=search>D find</div>",
    "plain containers": f"<div>{MENU}</div><div>{BODY}</div><div><p>D 2024</p></div>",
    "nested containers": f"<div><div>{MENU}</div><div><div>{BODY}</div></div></div><div>D imprint</div>",
    "no containers": f"{MENU}{BODY}",
    "short paragraphs": f"<div>{MENU}</div><div><h1>Kites</h1><p>Kim came.</p><p>Karl left early.</p><p>Kites fell.</p><p>Kay slept.</p></div>",
    "a recipe": f"<div>{MENU}</div><div><h1>Kale soup</h1><ul><li>Kale, two heads</li><li>Kidney beans</li></ul><ol><li>Kindle a fire.</li><li>Keep stirring.</li></ol></div>",
    "last words": f"<div>{MENU}</div><div><h1>Kites</h1><p>{K}</p><p>Kim.</p></div><div>D contact</div>",
    "list at the end": f"<div><p>{K}</p><p>Key points:</p><ul><li>Kites rise</li><li>Kites fall</li></ul></div><div>{MENU}</div>",
    "advert in article": f"<article><h1>Kites</h1><p>{K}</p><div class=ad>D buy</div><ins class=adsbygoogle>D deals</ins><p>Kim agreed.</p></article>",
    "notice in article": f"<article><div class=gdpr>{D}</div><h1>Kites</h1><p>{K}</p><p class=cookie-notice>D we use cookies</p></article>",
    "buttons in article": f"<article><h1>Kites</h1><p>{K}</p><button>D share</button><button type=submit>D print</button><p>Kim agreed.</p></article>",
    "span advert": f"<article><p>{K}</p><span class='ad-slot top'>D buy <span>D more</span> D now</span><p>Kim agreed.</p></article>",
    "comments below": f"<article>{BODY}</article><section id=comments><p>{D}</p><p>D me too</p><p>{D}</p></section>",
    "comments inside": f"<article>{BODY}<div class=comment-list><p>{D}</p><p>{D}</p></div></article>",
    "disqus": f"<div>{BODY}</div><div id=disqus_thread><p>{D}</p></div>",
    "sidebar first": f"<div class=sidebar><p>{D}</p>{MENU}</div><div class=content>{BODY}</div>",
    "table layout": f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table>",
    "table of data": f"<article><p>{K}</p><table><tr><th>Kind</th><td>Kite</td></tr><tr><th>Kilos</th><td>Kilo and a half</td></tr></table></article>",
    "quote and code": f"<article><h1>Kites</h1><blockquote>Keep calm.</blockquote><pre>Kite(1)</pre><p>{K}</p></article>",
    "line breaks": f"<div>{MENU}</div><div>{K}<br><br>{K}</div><div>D top</div>",
    "form around the page": f"<form id=f>{MENU}<div>{BODY}</div></form>",
    "form below": f"<div>{BODY}</div><form><p>D your name</p><p>{D}</p></form>",
    "body class": f"<body class='page sidebar-right search'><div>{MENU}</div><article>{BODY}</article></body>",
    "links in text": f"<article><p>Kites by <a href=/k>K. Kent</a></p><p><a href=/s>Kite story of the year</a></p><p>{K}</p></article>",
    "related stories": f"<article>{BODY}</article><div class=related-stories><p><a href=/d>D a story</a></p><p>{D}</p></div>",
    "newsletter inside": f"<main>{BODY}<div class=newsletter-signup><p>{D}</p></div><p>Kay slept.</p></main>",
    "sections": f"<div>{MENU}</div><main><section><h2>Kites</h2><p>{K}</p></section><section><h2>Kelp</h2><p>Kelp grows.</p></section></main>",
    "headline in header": f"<header>{MENU}</header><article><header><h1>Kites</h1></header><p>{K}</p><footer>D tags</footer></article>",
    "unclosed paragraphs": f"<nav>{MENU}</nav><article><h1>Kites<p>{K}<p>Kim agreed.<p>{K}</article><footer>D end",
    "upper case": f"<DIV CLASS='NAV'>{MENU}</DIV><ARTICLE><H1>Kites</H1><P>{K}</P></ARTICLE>",
    "figures": f"<article><h1>Kites</h1><figure><img src=a.png alt='D'><figcaption>Kite at noon</figcaption></figure><p>{K}</p></article>",
    "menu below": f"<div>{BODY}</div><div>{MENU}</div><div>D terms</div>",
    "a stray quote": f"<div>{MENU}</div><article><p class=x\">{K}</p><p title=\"a > b\">Kim agreed.</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = f"<html><head><title>D</title><style>p{{}}</style></head>{LAYOUTS[layout]}</html>"
    assert main_text(page).split("\n\n") == [b.text for b in text_blocks(page) if b.text.startswith("K")]


def test_time_grows_with_the_page():
    broken = {"tags": "<a ", "divisions": "<div>" * 5 + "</p></div></span></section>", "quotes": '<a ="', "scripts": "<script ", "marks": "<span class=ad>x"}
    for markup in broken.values():
        page = markup * (400_000 // len(markup))
        took = []
        for text in (page, page * 4):
            begin = time.process_time()
            main_text(text)
            took.append(time.process_time() - begin)
        assert took[1] < 10 * took[0] + 0.5
