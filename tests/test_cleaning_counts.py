from plexus.operators import cleaning
from plexus.plans import qa, questions, sources
from plexus.plans.forum import build_reddit_trusted
from plexus.sources import io


def test_counts_taken_while_writing_equal_separate_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = {r.source: tuple(r)[1:] for r in questions.cleaning_counts(spark, tables).collect()}
    raw = io.read_raw(spark, tables, "reddit_history")
    posts = cleaning.flatten_reddit(raw)
    items = cleaning.flatten_site_pages(io.read_raw(spark, tables, "site_pages"))
    elements = cleaning.flatten_trivia(io.read_raw(spark, tables, "trivia_batches"))
    kept = cleaning.trivia_kept(cleaning.decode_trivia(elements))
    decoded = sources.trivia_questions_decoded(io.read_raw(spark, tables, "trivia_batches")).count()
    sites = sources.build_stack_exchange_trusted(io.read_raw(spark, tables, "site_pages")).count()
    assert found == {
        "reddit": (posts.count(), cleaning.forum_posts_kept(posts).count(), cleaning.forum_documents(raw).count(), build_reddit_trusted(raw).count()),
        "stack_exchange": (items.count(), cleaning.site_items_kept(items).count(), sites, sites),
        "trivia": (elements.count(), kept.count(), decoded, decoded),
        "wikipedia": (qa.build_wikipedia_trusted(spark, tables).count(),) * 4,
    }
    assert all(n > 0 for counts in found.values() for n in counts)
