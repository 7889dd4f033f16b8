from tastewatch.cli import main

main()
