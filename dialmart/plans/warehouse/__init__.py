"""Core warehouse tables: unified sales, activations, daily facts and shared dimensions."""
