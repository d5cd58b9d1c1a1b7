"""Pages whose blocks are labelled by hand, from which the page model is trained.

``data-main="1"`` marks a block and all below it as main text, ``data-main="0"`` as anything else; unmarked
blocks belong to the main text that they surround, or else to nothing.  The texts are invented; the layouts are common ones.
"""

_LONG = "The river rose for three days before the old bridge gave way, and nobody in the valley could say why."
_MORE = "Engineers who came to look at it found the northern pier cracked from the waterline down to the bed."

LABELLED_PAGES = [
    f"""<html><head><title>t</title></head><body><nav><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></nav>
    <article data-main=1><h1>The bridge</h1><p>{_LONG}</p><p>{_MORE}</p><p>It fell.</p></article>
    <footer>&copy; 2020 Valley News. All rights reserved.</footer></body></html>""",
    f"""<html><body><header class="site-header"><a href=/>Valley</a><p>News since 1901</p></header><div class="content">
    <div class="post-body" data-main=1><h2>Repair begins</h2><p>{_MORE}</p><ul><li>New piers</li><li>New deck</li></ul>
    <blockquote>We will build it again.</blockquote><p>{_LONG}</p></div></div>
    <div class="sidebar"><h3>Popular</h3><ul><li><a href=c>{_LONG}</a></li><li><a href=d>Weather</a></li></ul></div>
    <div class="comments"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div><div class="comment"><p>I saw it.</p></div></div>
    <div id="footer"><p>Contact us</p></div></body></html>""",
    f"""<html><body><div class="cookie-notice"><p>We use cookies to improve this site. By going on you agree to it.</p><button>OK</button></div>
    <div class="menu"><a href=a>Home</a> <a href=b>About</a></div><main data-main=1><section><h1>Floods</h1><p>{_LONG}</p>
    <table><tr><td>Monday</td><td>2 m</td></tr></table></section><section><h2>Causes</h2><p>{_MORE}</p></section></main>
    <aside><p>{_MORE}</p><a href=x>Read on</a></aside><form><label>Mail</label><p>Subscribe to our letter</p></form></body></html>""",
    f"""<html><body><div id="nav"><ul><li><a href=a>One</a></li></ul></div><div class="ad"><p>{_MORE}</p></div>
    <div id="article" data-main=1><h1>A short note</h1><p>Yes.</p><p>{_LONG}</p><div class="ad" data-main=0><p>Buy a boat today.</p></div>
    <p>{_MORE}</p></div><section id="comments"><article class="comment"><p>{_MORE}</p></article></section>
    <footer><p>{_LONG}</p></footer></body></html>""",
    f"""<html><body><div class="banner"><p>Subscribe now and save half.</p></div><article data-main=1><header><h1>The ferry</h1></header>
    <p>{_LONG}</p><aside data-main=0><p>Related: the bridge</p></aside><figure><figcaption>The ferry at noon</figcaption></figure><p>{_MORE}</p>
    <div class="share" data-main=0><a href=x>Share</a></div></article><div class="related"><p><a href=y>More stories</a></p></div></body></html>""",
    f"""<html><body><p data-main=1>{_LONG}</p><p data-main=1>{_MORE}</p><div class="footer"><a href=z>Imprint</a></div></body></html>""",
    f"""<html><body><div><div data-main=1><h1>Plain</h1><div>{_LONG}</div><div>{_MORE}</div></div></div>
    <div><a href=q>Next page</a></div></body></html>""",
    f"""<html><body><div id="wrap"><div id="content" data-main=1><h1>Note</h1><p>One line.</p><p>Two.</p><div class="comments" data-main=0>
    <p>{_LONG}</p></div></div></div><div class="bottom-menu"><a href=a>Up</a></div></body></html>""",
    """<html><body><h1 data-main=1>Notice of works</h1><p data-main=1>From May on.</p></body></html>""",
    f"""<html><body><nav><a href=a>Home</a></nav><article data-main=1><h1>Council report</h1><p>{_LONG}</p>
    <p><a href=b>{_MORE}</a></p><p><a href=c>The full report of the council</a></p><ul><li><a href=d>Map of the valley</a></li></ul>
    </article><div class="related"><a href=e>Next</a></div><footer><p>Imprint</p></footer></body></html>""",
    f"""<html><body><article data-main=1><p><a href=b>Read the letter of the engineers here</a></p><p>It is short.</p>
    <p><a href=c>Read the answer of the mayor here</a></p></article><aside><a href=x>Weather</a></aside></body></html>""",
    f"""<html><body><main data-main=1><h1><a href=a>The old mill</a></h1><p><a href=b>{_LONG}</a></p></main>
    <div class="menu"><a href=a>{_MORE}</a></div></body></html>""",
    f"""<html><body><div>Home | News | About</div><div data-main=1>{_LONG}</div><div data-main=1>{_MORE}</div>
    <div>&copy; 2020 Valley News. All rights reserved.</div></body></html>""",
    f"""<html><body><div><a href=a>Home</a> | <a href=b>Sport</a></div><div><div data-main=1>{_MORE}</div><div data-main=1>It fell.</div></div>
    <div>Copyright 2021 The Lake</div></body></html>""",
    """<div data-main=1><p>The lake is calm today.</p></div>""",
    """<div data-main=1><p>The ferry sails at noon.</p><p>Bring a coat.</p></div>""",
    f"""<html><body><div data-main=1><p>{_LONG}</p><p>{_MORE}</p><p>It fell.</p><p>Nobody was hurt.</p><p>{_MORE}</p></div></body></html>""",
    f"""<html><body data-main=1><h1>Letters</h1><p>Dear readers,</p><p>{_LONG}</p><p>{_MORE}</p><p>Yours, the editors</p></body></html>""",
    f"""<html><body><div><div data-main=1><h2>Tides</h2><p>High at six.</p><p>Low at noon.</p><p>{_LONG}</p><p>High again at seven.</p></div></div>
    <div><a href=a>Tomorrow</a></div></body></html>""",
]
