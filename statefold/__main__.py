from statefold.cli import main

main()
