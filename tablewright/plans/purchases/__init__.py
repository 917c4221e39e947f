"""Customer purchase and lifetime analysis, based on shop logs and the loaded purchase history."""
