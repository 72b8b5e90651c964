"""Models for distributed training and scoring."""
