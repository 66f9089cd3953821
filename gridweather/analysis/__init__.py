"""Generation and weather analyses built on the silver and gold layers."""
