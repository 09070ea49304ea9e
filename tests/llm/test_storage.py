import pytest

from spokelake.llm import language, quality, toxicity, urls
from spokelake.llm.storage import load_model, save_model
from spokelake.sources.scratch import working_scope
from spokelake.sources.tables import read_source_table

MODEL_CASES = {
    "language": (
        "documents",
        lambda docs, _: language.train_language_model(docs),
        language.identify_languages,
    ),
    "toxicity": ("documents", toxicity.train_toxicity_model, toxicity.score_toxicity),
    "url": (
        "pages",
        lambda pages, _: urls.train_url_model(urls.label_by_terms(pages), n_trees=2),
        urls.filter_urls,
    ),
    "cutoffs": (
        "documents",
        lambda docs, labels: quality.calibrate_cutoffs(
            quality.measure_quality(docs), labels
        ),
        lambda docs, cutoffs: quality.apply_quality_rules(
            quality.measure_quality(docs), cutoffs
        ),
    ),
}


@pytest.mark.parametrize("examples", ["true", "false"])
@pytest.mark.parametrize("kind", MODEL_CASES)
def test_saved_model_works_after_temp_table_cleanup(
    spark, medium_sample, tmp_path, kind, examples
):
    table_name, train, predict = MODEL_CASES[kind]
    df = read_source_table(spark, medium_sample, table_name)
    model_path = str(tmp_path / "model")
    with working_scope():
        model = train(
            df.filter(examples), read_source_table(spark, medium_sample, "labels")
        )
        save_model(spark, model, model_path)
        expected = predict(df, model).collect()
        with pytest.raises(FileExistsError):
            save_model(spark, model, model_path)
    assert predict(df, load_model(spark, model_path)).collect() == expected
