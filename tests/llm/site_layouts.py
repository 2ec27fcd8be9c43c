"""Synthetic HTML templates for common site layouts, independent of the training page generator."""

from tests.llm.support import generate_text


def _widget(widget_type, inner_html):
    return f'<div class="pb-element pb-widget pb-widget-{widget_type}"><div class="pb-widget-container">{inner_html}</div></div>'


# Layout types that the training data is meant to cover.
KNOWN_LAYOUTS = {
    "page builder": "<header><nav>{links}</nav></header><div class='pb'><section class='pb-section'>"
    + _widget("heading", "<h1>{title}</h1>")
    + _widget("text-editor", "{lead}")
    + _widget("text-editor", "{rest}")
    + "</section></div><footer><p>{note}</p></footer>",
    "title in the page's header": "<nav>{links}</nav><header class='masthead'><div class='container'><h1>{title}</h1>"
    "</div></header><article>{lead}{rest}</article><footer>{note}</footer>",
    "title in a banner": "<div id='header'><a href='/'>Site</a>{links}</div><div class='banner'><h1>{title}</h1></div>"
    "<div id='content'>{lead}{rest}</div><div id='footer'>{note}</div>",
    "long consent dialog": "<div class='consent-modal' role='dialog'><h2>Your privacy</h2>{terms}<button>OK</button>"
    "</div><nav>{links}</nav><div class='story'><h1>{title}</h1>{lead}{rest}</div>",
    "no first heading": "<div class='topnav'>{links}</div><div class='post'><h2 class='post-title'>{title}</h2>"
    "<div class='post-body'>{lead}{rest}</div></div><div class='comments'>{talk}</div><div class='foot'>{note}</div>",
}
# Held-out layouts that neither the features nor the training data were designed for.
UNSEEN_LAYOUTS = {
    "wiki": "<div id='mw-head'>{links}</div><div id='content' class='mw-body'><h1 id='firstHeading'>{title}</h1>"
    "<div id='bodyContent'><div class='mw-parser-output'>{lead}<div id='toc' role='navigation'>{links}</div>{rest}"
    "</div></div></div><div id='mw-panel'>{links}</div><div id='footer'><ul><li>{note}</ul></div>",
    "manual": "<div class='related' role='navigation'>{links}</div><div class='document'><div class='bodywrapper'>"
    "<div class='body' role='main'><section id='usage'><h1>{title}</h1>{lead}{rest}</section></div></div>"
    "<div class='docsidebar' role='navigation'><h3>Contents</h3>{links}</div></div><div class='footer'>{note}</div>",
    "utility classes": "<div class='flex flex-col min-h-screen'><div class='border-b px-4'>{links}</div>"
    "<main class='mx-auto max-w-2xl'><h1 class='text-3xl font-bold'>{title}</h1><div class='mt-6 prose'>{lead}{rest}"
    "</div></main><footer class='py-8 text-sm'>{note}</footer></div>",
    "hashed classes": "<div id='root'><div class='css-1x9a'><nav class='css-77f'>{links}</nav><article class='css-9k2'>"
    "<div class='css-3b1'><h1 class='css-a81'>{title}</h1></div><section class='css-c40'><div class='css-53u'>{lead}"
    "</div><aside class='css-ew4'>{note}</aside><div class='css-53u'>{rest}</div></section></article></div></div>",
    "grid with cards": "<nav class='navbar navbar-dark'>{links}</nav><div class='container'><div class='row'>"
    "<div class='col-lg-8'><h1 class='mt-4'>{title}</h1>{lead}{rest}<div class='card' id='comments'>{talk}</div></div>"
    "<div class='col-md-4 sidebar'><div class='card'><h5>About</h5><div class='card-body'>{note}</div></div></div>"
    "</div></div>",
    "fields and regions": "<header role='banner'>{links}</header><div class='region region-content'>"
    "<div class='block block-system'><h1 class='page-title'>{title}</h1><div class='node node-article'>"
    "<div class='field field-name-body'><div class='field-items'><div class='field-item even'>{lead}{rest}</div></div>"
    "</div></div></div></div><div class='region region-sidebar-first'><div class='block'><p>{note}</p></div></div>",
    "hosted blog": "<div class='header-outer'><div class='widget Header'><h1 class='title'><a href='/'>A blog</a></h1>"
    "</div></div><div class='main section'><div class='widget Blog'><div class='post hentry'>"
    "<h3 class='post-title entry-title'>{title}</h3><div class='post-body entry-content'>{lead}{rest}</div></div></div>"
    "</div><div class='sidebar section'><div class='widget Archive'><h2>Archive</h2>{links}</div></div>",
    "news with teasers": "<header>{links}</header><main><article><h1>{title}</h1>{lead}<div class='ad-container'>"
    "<span>Advertisement</span></div>{rest}</article><section class='more-stories'><h2>More</h2>"
    "<article><h3><a href='/a'>Another story</a></h3><p>{note}</p></article></section></main><footer>{links}</footer>",
    "custom elements": "<site-header>{links}</site-header><app-page><story-view><h1>{title}</h1><rich-text>{lead}{rest}"
    "</rich-text></story-view><comment-list>{talk}</comment-list></app-page><site-footer><p>{note}</p></site-footer>",
    "letter": "<div class='topbar'>{links}</div><div class='single-post'><div class='post-header'><h1>{title}</h1>"
    "</div><div class='available-content'><div class='body markup'>{lead}<div class='subscribe-widget'><p>{note}</p>"
    "<form><input></form></div>{rest}</div></div></div><div id='discussion'><h4>Discussion</h4>{talk}</div>",
}


def filled(layout, seed):
    """Render a layout with synthetic text and return the HTML and the expected article blocks."""
    base_seed = 100 * seed
    title = generate_text(base_seed, 4 + seed % 6).replace(".", "")
    lead, *rest = (
        generate_text(base_seed + i, 20 + (seed + i) * 17 % 80)
        for i in range(1, 3 + seed % 5)
    )
    html = layout.format(
        title=title,
        lead=f"<p>{lead}</p>",
        rest="".join(f"<p>{text}</p>" for text in rest),
        links=f"<ul>{''.join(f'<li><a href=/>{generate_text(base_seed + 20 + i, 2)}</a>' for i in range(5))}</ul>",
        note=generate_text(base_seed + 30, 10 + seed % 25),
        terms="".join(
            f"<p>{generate_text(base_seed + 40 + i, 110)}</p>" for i in range(6)
        ),
        talk="".join(
            f"<div><b>Reader</b><p>{generate_text(base_seed + 50 + i, 60)}</p></div>"
            for i in range(3)
        ),
    )
    return html, [title, lead, *rest]
