from touchline.functions.udfs import call_batch_kernel


def test_batch_kernel_chunks_large_batches_and_preserves_row_alignment(spark):
    def describe_blocks(blocks):
        return [(block[0], sum(other.nbytes for other in blocks)) for block in blocks]

    df = spark.range(0, 200, 1, 1).selectExpr("id", "array_repeat(id, 10000) AS block")
    results = df.select(
        "id",
        call_batch_kernel(describe_blocks, "first bigint, held bigint", "block").alias(
            "seen"
        ),
    ).collect()
    assert [row.seen["first"] for row in results] == list(range(200))
    assert max(row.seen.held for row in results) < 5e6
