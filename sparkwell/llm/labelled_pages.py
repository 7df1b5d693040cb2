"""Labelled web pages that the content model learns from.

The pages are written for this purpose and show common layouts. An element with the
attribute ``data-skip`` and all in it is not main text; the rest of the body is.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour news</title></head><body><div class="cookie-notice" data-skip><p>We use cookies to
    improve this site. Read our policy.</p><button>Accept</button></div><header class="site-header" data-skip><a href="/">
    Harbour news</a><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav></header><main>
    <article><h1>The ferry returns</h1><p>After two winters in dock, the old ferry crossed the bay again on Monday, with
    forty passengers on deck.</p><p>Short.</p><div class="ad" data-skip><p>Buy new boots today. They keep your feet dry all
    year round, in any weather.</p></div><p>The crossing takes half an hour, as it did when the <a href="/t">first timetable
    </a> was printed.</p></article></main><aside class="sidebar" data-skip><h2>Most read</h2><ul><li><a href="/1">Ten walks
    </a></li><li><a href="/2">A quiet market</a></li></ul></aside><section id="comments" data-skip><h3>2 comments</h3>
    <article class="comment"><p>I took it as a child, and I still remember the smell of the engine room.</p></article>
    <form><label>Your comment</label><textarea></textarea></form></section><footer data-skip><p>&copy; Harbour news. All
    rights reserved, also those of translation.</p></footer></body></html>""",
    """<html><head><title>Bread</title></head><body><div id="wrapper"><div id="menu" data-skip><a href="/">Home</a> <a
    href="/r">Recipes</a></div><div id="content"><h1>Plain bread</h1><p>Mix flour, water, salt and yeast, and leave the
    dough under a cloth until it has doubled.</p><ul><li>500 g of flour</li><li>A spoon of salt</li></ul><h2>Baking</h2>
    <p>Bake it for forty minutes in a hot oven. It is done when it sounds hollow.</p><div class="share" data-skip><a
    href="#">Share</a> <a href="#">Print</a></div><div class="related-posts" data-skip><h3>You may also like</h3><p><a
    href="/x">Rye bread with seeds</a></p></div></div><div id="sidebar" data-skip><p>Our baker has written about bread for
    twenty years and lives near the mill.</p><form><input name="q"><button>Search</button></form></div><div id="footer"
    data-skip>Contact us by post or telephone on any working day.</div></div></body></html>""",
    """<html><body><nav data-skip><ul><li><a href="/1">One</a></li></ul></nav><div class="banner" data-skip>Summer sale, half
    price on all lamps until Sunday.</div><article><header><h1>On lamps</h1></header><p>A lamp should light the page, not
    the reader.</p><blockquote>Light is the first of painters.</blockquote><table><tr><td>Height</td><td>40 cm</td></tr>
    </table><p>That is all.</p></article><footer data-skip>lamps.example &middot; made with care in a small town by the
    sea.</footer></body></html>""",
    """<html><body><div class="page"><div class="top-nav" data-skip><span><a href="/">Start</a></span></div><div
    class="notice" data-skip><p>This site will be closed for repairs on Friday night. Thank you for your patience.</p></div>
    <div class="post"><h2>A walk to the dam</h2><div class="entry"><p>We left at six, before the heat, and followed the
    river north.</p><p>At the dam we turned back.</p></div></div><div class="newsletter" data-skip><p>Get our letters every
    week. You can stop them at any time.</p><form><input><button>Subscribe</button></form></div><div class="comments"
    data-skip><div class="comment"><p>Lovely pictures, thank you for sharing them with all of us here.</p></div><div
    class="comment"><p>Is the path open in winter?</p></div></div></div></body></html>""",
    """<html><body><div><div><div><p>The council met on Tuesday and approved the new bridge by a narrow vote.</p><p>Work
    starts in May.</p><p>Yes.</p></div></div></div><aside data-skip><p>Advertisement: the best coffee in town is roasted
    daily at the corner of Mill Street.</p></aside><div class="footer" data-skip><p>Terms and privacy. This site is run by
    volunteers.</p></div></body></html>""",
    """<html><body><header data-skip><h1><a href="/">The Gardener</a></h1><p>Notes from a small garden, every week since the
    spring of last year.</p></header><main><h1>Beans</h1><p>Sow them late.</p><section><h2>Water</h2><p>Beans want water in
    the evening, and never on the leaves.</p></section></main><form class="contact" data-skip><p>Write to us and we will
    answer within a week.</p><label>Name</label><select><option>Question</option></select></form></body></html>""",
    """<body><div id="top" data-skip><a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a></div><div>The mill
    has stood empty since the flood, and nobody knows who holds the keys to it now.</div><div>It will be sold in June.</div>
    <div>The council wants a school there.</div><div class="footer" data-skip>All rights reserved by the owners of this
    site, 2019.</div></body>""",
    """<body>Dear friends,<br><br>the winter was long, and the letter that you sent in January reached me only last week,
    with both stamps missing.<br><br>Write again soon.</body>""",
    """<body><table><tr><td data-skip><a href="/1">Maps</a><br><a href="/2">Prices</a></td><td>The valley is best reached by
    the old road, which is open from April until the first snow falls.<br>Take water with you.</td></tr></table></body>""",
    """<div><div><div>Nobody had counted the steps of the tower before, so we did it twice and came to the same number.</div>
    </div></div>""",
    """<body><div class="nav-links" data-skip><a href="/">Start</a> | <a href="/all">All tables</a></div><div
    class="search-results-study"><div>How people read lists of results has hardly changed in ten years, as this study
    shows.</div><div>Most stop at the third.</div></div><div class="cookie-bar" data-skip>This site keeps small files on your
    computer to remember what you like to read.</div></body>""",
    """<body><div data-skip><ul><li><a href="/a">Wool</a></li><li><a href="/b">Yarn</a></li></ul></div><div class="box"><div>
    Wash it by hand, in cold water, and never hang it up while it is wet, or it will lose its shape.</div><div><div>Dry it
    flat.</div></div></div></body>""",
    """<body><nav data-skip><a href="/">Home</a></nav><article><h1>Where to read on</h1><p>Three reports cover the flood, and
    the second has the best maps of the lower town.</p><ul><li><a href="/r1">The first report</a></li><li><a href="/r2">The
    second report</a></li></ul><table><tr><td><a href="/m">Map of the town</a></td><td>1 MB</td></tr></table><p><a
    href="/all">Every report since 1950</a></p><ul class="share-links" data-skip><li><a href="#">Send</a></li></ul></article>
    </body>""",
    """<body>It works.</body>""",
)
