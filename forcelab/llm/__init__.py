"""Jobs that turn raw text, pages and chats into language-model training data."""
