"""Tests for parsing HTML snapshots. The malformed pages are synthetic."""

from pyspark.sql.functions import col, concat, lit, repeat

from pagetide.functions import html, page_schema
from pagetide.operators import pages
from tests.support import evaluate, snapshot, table


def test_head_title_returns_first_title_in_head(spark):
    expected = {
        "<head><TITLE lang='a>b'> A\n</Title ><title>B</title></head>": " A\n",
        "<title></title>": "",
        "<!-- <title>A</title></head> --><script>'<title>B</title><body>'</script><title>C</title>": "C",
        "<header></header><titles>A</titles><title>1 < 2</title>": "1 < 2",
        "<head></head><title>A</title>": None,
        "<BODY class=x><svg><title>Logo</title></svg>": None,
        "<title>Unclosed</head><body><svg><title>Logo</title>": None,
        "<!-- unclosed <title>A</title>": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, html.head_title, expected) == expected


def test_entities_are_decoded_once(spark):
    invalid_entities = "Q&A &amp &unknown; &#0; &#xD800; &#1114112; &#99999999999;"
    expected = {
        "&amp;lt; &apos;&euro;&Agrave;&agrave;": "&lt; '€Àà",
        "&#8217;&#x1F331;&#X41;&#0000000065;&#xFEFF;": "’🌱AA\ufeff",
        invalid_entities: invalid_entities,
        None: None,
    }
    assert evaluate(spark, html.decode_entities, expected) == expected


def test_script_texts_returns_raw_text_and_skips_commented_out_scripts(spark):
    expected = {
        "<!-- <script>a</script> --><SCRIPT type='x'>&amp; <!-- </p></script ><script>c": [
            "&amp; <!-- </p>",
            "c",
        ],
        "<scripted>a</scripted><script src='x'></script>": [],
    }
    assert evaluate(spark, html.script_texts, expected) == expected


def test_link_hrefs_extracts_only_quoted_anchor_hrefs(spark):
    expected = {
        """<A title="href='no'" data-href="no" HREF = '/a&amp;b'><a\nhref="it's">""": [
            "/a&amp;b",
            "it's",
        ],
        """<a href=/bare><area href="x"><!-- <a href="x"> --><script>'<a href="x">'</script><a>""": [],
    }
    assert evaluate(spark, html.link_hrefs, expected) == expected


def test_body_text_extracts_only_visible_text(spark):
    page = "<title>no</title></head><body a='>no'>one<svg><title>no</title></svg><style>no</style><!--no--><b>1 < 2</b>"
    texts = evaluate(spark, html.body_text, [page, "<p>bare<script>no"])
    assert [text.split() for text in texts.values()] == [
        ["one", "1", "<", "2"],
        ["bare"],
    ]


def test_large_pathological_pages_are_fully_parsed(spark):
    fillers = [
        "<",
        "<a ",
        "<b>x",
        "-",
        "<!---->",
        "<script></script>",
        "<i a=b ",
        "&amp;",
    ]
    fillers_df = spark.createDataFrame(
        [(filler,) for filler in fillers], "filler string"
    )
    page = concat(
        repeat("filler", 200_000),
        lit("><title>End</title><script>last</script><a href='/z'>"),
    )
    parsed_df = fillers_df.select(page.alias("page")).select(
        html.head_title(col("page")),
        html.script_texts(col("page")),
        html.link_hrefs(col("page")),
        html.body_text(col("page")).contains("last"),
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        ("End", ["last"], ["/z"], False)
    ] * len(fillers)


def test_page_is_classified_by_second_schema_script(spark, site):
    expected = {
        '"articleSection":"Energy","keywords":["Report","Article"]': (
            "Energy",
            '"Report","Article"',
            "Article",
            4,
        ),
        'articleSection":"",articleSection":"B",keywords":[1],keywords":["Reports"]': (
            "B",
            '"Reports"',
            "Report",
            1,
        ),
        '"articleSection":["Buildings"],"keywords":["Video"]': (None, '"Video"', "", 5),
        '"@type":"NewsArticle"': (
            None,
            'schema.org "@type":"NewsArticle"',
            "Article",
            4,
        ),
    }
    first_script = '<script>schema.org "keywords":["report"]</script>'
    snapshots = [
        snapshot(
            script,
            f"{first_script}<script>x</script><script>schema.org {script}</script>",
        )
        for script in expected
    ]
    snapshots_df = table(
        spark,
        "page_snapshots",
        [*snapshots, snapshot("one script", first_script), snapshot("failed")],
    )
    metadata_by_url = {
        row[0]: tuple(row[1:])
        for row in pages.page_schema_metadata(snapshots_df, site).collect()
    }
    assert metadata_by_url == {**expected, "one script": (None, None, "", 5)}


def test_keywords_are_normalised_and_deduplicated(spark):
    expected = {
        '"keywords":[" Solar ","solar","","Costs, local"]': ["solar", "costs, local"],
        '"a":["b"]': None,
    }
    assert evaluate(spark, page_schema.keywords, expected) == expected
