from marquee.llm.url_filter import judge_urls

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"))


def judge(spark, urls):
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, min_support=0.05).collect()
    assert len(got) == len(rows)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}


def test_longest_rule_wins(spark):
    urls = ["HTTP://M.Example.com/en/A?b#c", "https://www.example.com/en/1", "http://a.com", "x://badexample.com/en/", "http://a.net/es/?q"]
    urls += [None, "no scheme/en/", "", "http://?x", "http://h.org/" + "p/" * 20_000]
    got = judge(spark, urls)
    assert got[0] == ("m.example.com", "/en/A", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("a.com", "", None, "allow")
    assert got[3] == ("badexample.com", "/en/", "com/", "allow")
    assert got[4] == ("a.net", "/es/", "net/es/", "block")
    assert all(got[i] == ("", "", None, "allow") for i in (5, 6, 7, 8))


def test_mined_rules_reach_unlisted_addresses(spark):
    urls = [f"http://casino-{i}.example.com/en/{i}" for i in range(30)] + [f"http://news-{i}.org/de/{i}" for i in range(30)]
    got = judge(spark, urls + ["http://casino-99.org/fr/x", "http://garden.org/fr/x"] + ["http://garden.org/fr/x"])
    assert got[60] == ("casino-99.org", "/fr/x", None, "block")
    assert got[61] == got[62] == ("garden.org", "/fr/x", None, "allow")
    assert judge(spark, []) == {}
