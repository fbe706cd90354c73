"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All but
the last return full document rows, so a stage can be run, persisted and inspected independently.

Every stage handles text of any length without truncation, accepts null ids, and returns empty
output for empty input. Extra columns of any name pass unchanged through all stages but the last.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playcounts.llm import plans
from playcounts.llm.exact_dedup import drop_exact_duplicates
from playcounts.llm.mixing import cyclic_weights, mix_sources
from playcounts.llm.packing import pack_documents
from playcounts.llm.quality_classifier import keep_quality_documents
from playcounts.llm.rows import save
from playcounts.llm.simhash import drop_near_duplicates
from playcounts.session import session_builder
from playcounts.storage.files import Location
from playcounts.storage.scratch import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` dataset.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. The
    threshold is inclusive. If there are no labels, all documents pass.
    """
    model = plans.train_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return keep_quality_documents(docs, model, plans.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, keeping the longest.

    Ties are broken by smallest id. Null text equals empty text, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component.

    Null and empty texts belong to the same component, and identical rows are kept once.
    """
    return drop_near_duplicates(docs, **plans.SIMHASH_OPTIONS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id.

    Null is a separate source, texts with no words are dropped, and duplicate rows count separately.
    """
    return mix_sources(
        docs, cyclic_weights(docs, plans.SOURCE_WEIGHTS), **plans.MIX_OPTIONS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with its position in a training sequence.

    Null or empty text yields only the EOS token, and every copy of a document is packed.
    """
    tokenizer = plans.tokenizer_file(plans.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, plans.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet.

    If ``output`` is set, each result is persisted there under its stage name, and an interrupted
    run resumes after the last completed stage. Otherwise results are written to scratch files.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        if output is None:
            docs = save(stage(spark, docs, sf_dir))
        else:
            output_dir = Location(spark, output)
            if not (output_dir / name).exists():
                with output_dir.publishing(name) as staging_dir:
                    stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            docs = spark.read.parquet((output_dir / name).path)
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result; finished ones are skipped"
    )
    options = parser.parse_args(argv)
    run(session_builder().getOrCreate(), options.data_dir, options.output)


if __name__ == "__main__":
    main()
