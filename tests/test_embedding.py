from learnspark.functions.text import TEXT_BATCH_BYTES
from learnspark.transcripts.embedding import embed


def test_embed_limits_encoder_batch_bytes(spark):
    def length_encoder(texts):
        return [[len(text), sum(map(len, texts))] for text in texts]

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "if(id = 0, null, repeat('a', int(id * 100))) as text"
    )
    vectors = dict(texts_df.select("id", embed("text", length_encoder)).collect())
    assert [vectors[n][0] for n in range(200)] == [n * 100 for n in range(200)]
    assert (
        max(batch_bytes for _, batch_bytes in vectors.values())
        < TEXT_BATCH_BYTES + 20_000
    )
