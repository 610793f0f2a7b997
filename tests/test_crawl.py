from tidings.plans.crawl import crawl_listing_pages


def test_messages_of_a_crawl_parse_each_page_once(spark, data_root):
    """All four kinds of records come from stored cards, so no plan parses again."""
    plan = crawl_listing_pages(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "parquet" in plan and "_parse_batches" not in plan
