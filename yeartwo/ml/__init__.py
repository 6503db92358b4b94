"""The retention risk model and the comment topic model."""
