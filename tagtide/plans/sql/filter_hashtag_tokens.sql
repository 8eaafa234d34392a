SELECT id, hashtag FROM token_uses
