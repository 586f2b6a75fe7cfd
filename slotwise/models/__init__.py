"""The models that the training table exists for, and others fitted on the same events."""
