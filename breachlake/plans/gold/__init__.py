"""Gold layer: train and test tables, with all statistics fitted on the training set."""
