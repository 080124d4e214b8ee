"""Table operators: DataFrame in, DataFrame out, all work on Spark."""
