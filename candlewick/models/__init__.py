"""Tree ensemble training and inference for all symbols and folds in a single Spark job."""
