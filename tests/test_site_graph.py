"""Test graph operators against single-machine reference implementations."""

from collections import Counter
from random import Random

from pagetide.operators import site_graph
from tests.support import assert_same_rows, hit, collect_sorted_rows, snapshot, table


def test_long_chain_and_hub_each_form_one_connected_component(spark, site):
    titles = [f"t{i:03}" for i in range(200)]
    Random(1).shuffle(titles)
    chain = [
        (title, f"u{(i + offset)}?q={offset}")
        for i, title in enumerate(titles)
        for offset in (0, 1)
    ]
    edges = [
        *chain,
        *((f"h{i:02}", "hub") for i in range(50)),
        ("u1", "t001"),
        ("Page not found", "hub"),
    ]
    hits_df = table(
        spark,
        "hits",
        [hit(page_title=title, full_page_url=url) for title, url in edges],
    )

    groups_df = site_graph.page_identity_groups(hits_df, site).drop("page_title")
    assert Counter(collect_sorted_rows(groups_df)) == {
        ("t000", 200, 201, 400): 200,
        ("h00", 50, 1, 50): 50,
        ("u1", 1, 1, 1): 1,
    }


def test_resolve_redirects_matches_sequential_traversal(spark):
    rng = Random(2)
    redirects = {f"c{i}": f"c{i + 1}" for i in range(130)} | {"c130": None}
    redirects |= {
        f"r{i}": f"r{rng.randrange(70)}" if i % 10 else None for i in range(60)
    }
    redirects |= {
        "into": "ring0",
        **{f"ring{i}": f"ring{(i + 1) % 4}" for i in range(4)},
        "failed": None,
    }

    def follow_redirects(url):
        for hops in range(len(redirects) + 1):
            if redirects.get(url) is None:
                return (
                    (
                        "missing"
                        if url not in redirects
                        else "failed" if url == "failed" else "page"
                    ),
                    url,
                    hops,
                )
            url = redirects[url]
        return "loop", None, None

    snapshots = [
        snapshot(url, None if url == "failed" else "", target)
        for url, target in redirects.items()
    ]
    expected = [(url, *follow_redirects(url)) for url in redirects]
    assert {row[1] for row in expected} == {"page", "failed", "missing", "loop"}
    assert_same_rows(
        collect_sorted_rows(
            site_graph.resolve_redirects(table(spark, "page_snapshots", snapshots))
        ),
        expected,
    )


def test_internal_link_rank_matches_reference_pagerank(spark):
    rng, num_pages = Random(3), 30
    links = {
        page: set(rng.sample(range(num_pages), page % 4)) - {page}
        for page in range(num_pages)
    }
    href_templates = ["/{}", "https://a.test/{}#top", "http://a.test/{}"]

    def build_html(page):
        ignored = [
            f"/{page}",
            "#top",
            "/failed",
            "//a.test/1",
            "http://elsewhere.test/",
            "1",
        ]
        hrefs = [
            rng.choice(href_templates).format(target)
            for target in links[page]
            for _ in range(2)
        ]
        return "".join(f'<a href="{href}">' for href in hrefs + ignored)

    ranks = dict.fromkeys(links, 1 / num_pages)
    for _ in range(20):
        contributions = Counter()
        for page, targets in links.items():
            contributions.update(
                dict.fromkeys(targets or links, ranks[page] / len(targets or links))
            )
        ranks = {page: 0.15 / num_pages + 0.85 * contributions[page] for page in links}

    snapshots = [
        snapshot("http://a.test/failed"),
        *(snapshot(f"http://a.test/{page}", build_html(page)) for page in links),
    ]
    in_degrees = Counter(target for targets in links.values() for target in targets)
    expected = [
        (f"http://a.test/{page}", in_degrees[page], len(links[page]), ranks[page])
        for page in links
    ]
    assert_same_rows(
        collect_sorted_rows(
            site_graph.internal_link_rank(table(spark, "page_snapshots", snapshots))
        ),
        expected,
    )
