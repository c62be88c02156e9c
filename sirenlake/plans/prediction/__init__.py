"""Response model training, evaluation and scoring, and demand forecasting."""
