"""The five preprocessing stages that transform raw tables into model-ready tables."""
