"""End-to-end jobs composed from the operators: the training-table build,
scoring preparation, model selection and evaluation."""
